WITH u AS (
  SELECT chrom, count(DISTINCT record_id) AS n_records FROM call_records
  WHERE chrom NOT IN (SELECT chrom FROM contig_catalog) GROUP BY chrom
), f AS (
  SELECT lower(regexp_replace(chrom, '[\s\x{200B}\x{200C}\x{200D}\x{FEFF}]', '', 'g')) AS key, min(chrom) AS suggested
  FROM contig_catalog GROUP BY 1 HAVING count(*) = 1
)
SELECT u.chrom, u.n_records, f.suggested FROM u
LEFT JOIN f ON lower(regexp_replace(u.chrom, '[\s\x{200B}\x{200C}\x{200D}\x{FEFF}]', '', 'g')) = f.key
