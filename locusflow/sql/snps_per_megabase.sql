WITH r AS (
  SELECT record_id, file_path, line_no, chrom, pos, ref, alt,
         TRY_CAST(string_split(samples[1], ':')[list_position(string_split(format, ':'), 'DP')] AS INTEGER) AS dp
  FROM call_records WHERE pos IS NOT NULL
), firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY chrom, pos ORDER BY file_path, line_no, record_id) AS rn FROM r
  ) WHERE rn = 1
)
SELECT f.chrom, count(*) AS n_snps, count(*) / (any_value(c.length) / 1000000.0) AS per_mb
FROM firsts f JOIN contig_catalog c ON f.chrom = c.chrom
WHERE f.dp >= 40 GROUP BY f.chrom
