WITH r AS (
  SELECT record_id, file_path, line_no, chrom, pos, ref, alt,
         TRY_CAST(nullif(regexp_extract(info, '(^|;)DP=([^;]*)', 2), '') AS INTEGER) AS dp
  FROM call_records WHERE pos IS NOT NULL
), firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY chrom, pos ORDER BY file_path, line_no, record_id) AS rn FROM r
  ) WHERE rn = 1
)
SELECT chrom, pos, dp, ref, alt FROM firsts WHERE dp >= 40
