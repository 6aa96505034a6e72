WITH r AS (
  SELECT record_id, file_path, line_no, chrom, pos, ref, alt,
         TRY_CAST(string_split(samples[1], ':')[list_position(string_split(format, ':'), 'DP')] AS INTEGER) AS dp
  FROM call_records WHERE pos IS NOT NULL
)
SELECT file_path, chrom, pos, dp, ref, alt FROM (
  SELECT *, row_number() OVER (PARTITION BY file_path, chrom, pos ORDER BY line_no, record_id) AS rn FROM r
) WHERE rn = 1 AND dp >= 40
