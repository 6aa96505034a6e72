WITH r AS (SELECT DISTINCT record_id, chrom, ref, alt FROM call_records)
SELECT chrom,
  CASE WHEN contains(alt, ',') THEN 'multiallelic'
       WHEN length(ref) = 1 AND length(alt) = 1 THEN 'snp'
       WHEN length(ref) = length(alt) THEN 'mnp'
       WHEN length(alt) > length(ref) THEN 'insertion'
       ELSE 'deletion' END AS class,
  count(*) AS n_records
FROM r GROUP BY 1, 2
