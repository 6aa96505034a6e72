WITH r AS (SELECT DISTINCT record_id, chrom, pos, file_path, ref, alt FROM call_records WHERE pos IS NOT NULL)
SELECT chrom, pos, count(DISTINCT record_id) AS n_records, count(DISTINCT file_path) AS n_files,
       count(DISTINCT (ref, alt)) AS n_alleles
FROM r GROUP BY chrom, pos HAVING count(DISTINCT record_id) >= 2
