WITH r AS (
  SELECT record_id, file_path, line_no, chrom, pos, ref, alt,
         TRY_CAST(string_split(samples[1], ':')[list_position(string_split(format, ':'), 'DP')] AS INTEGER) AS dp
  FROM call_records WHERE pos IS NOT NULL
), firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY chrom, pos ORDER BY file_path, line_no, record_id) AS rn FROM r
  ) WHERE rn = 1
)
SELECT chrom, t AS coverage, count(*) AS n_snps
FROM firsts, (SELECT unnest([0, 10, 20, 30, 40, 50, 60]) AS t) ts
WHERE dp IS NOT NULL AND dp >= t
GROUP BY chrom, t
