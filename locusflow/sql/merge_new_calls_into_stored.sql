WITH r AS (
  SELECT record_id, file_path, line_no, chrom, pos, ref, alt,
         TRY_CAST(string_split(samples[1], ':')[list_position(string_split(format, ':'), 'DP')] AS INTEGER) AS dp
  FROM call_records WHERE pos IS NOT NULL
), firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY chrom, pos ORDER BY file_path, line_no, record_id) AS rn FROM r
  ) WHERE rn = 1
)
SELECT chrom, pos, dp, ref, alt FROM stored_snps
UNION ALL
SELECT chrom, pos, dp, ref, alt FROM firsts f
WHERE dp >= 30 AND NOT EXISTS (SELECT 1 FROM stored_snps s WHERE s.chrom = f.chrom AND s.pos = f.pos)
