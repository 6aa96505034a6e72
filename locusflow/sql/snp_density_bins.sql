WITH r AS (
  SELECT record_id, file_path, line_no, chrom, pos, ref, alt,
         TRY_CAST(string_split(samples[1], ':')[list_position(string_split(format, ':'), 'DP')] AS INTEGER) AS dp
  FROM call_records WHERE pos IS NOT NULL
), firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY chrom, pos ORDER BY file_path, line_no, record_id) AS rn FROM r
  ) WHERE rn = 1
)
SELECT chrom, CAST(floor((pos - 1) / 1000000) * 1000000 + 1 AS BIGINT) AS bin_start, count(*) AS n_snps
FROM firsts WHERE dp >= 40 GROUP BY 1, 2
