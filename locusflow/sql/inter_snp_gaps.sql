WITH r AS (
  SELECT record_id, file_path, line_no, chrom, pos, ref, alt,
         TRY_CAST(string_split(samples[1], ':')[list_position(string_split(format, ':'), 'DP')] AS INTEGER) AS dp
  FROM call_records WHERE pos IS NOT NULL
), firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY chrom, pos ORDER BY file_path, line_no, record_id) AS rn FROM r
  ) WHERE rn = 1
), g AS (
  SELECT chrom, pos - lag(pos) OVER (PARTITION BY chrom ORDER BY pos) AS gap FROM firsts WHERE dp >= 40
)
SELECT chrom, count(gap) AS n_gaps, min(gap) AS min_gap, max(gap) AS max_gap, avg(gap) AS mean_gap
FROM g GROUP BY chrom HAVING count(gap) > 0
