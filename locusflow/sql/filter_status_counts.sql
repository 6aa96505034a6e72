WITH r AS (SELECT DISTINCT record_id, chrom, filter FROM call_records)
SELECT r.filter, coalesce(c.kind, 'unknown') AS kind, count(*) AS n_records
FROM r LEFT JOIN contig_catalog c ON r.chrom = c.chrom GROUP BY 1, 2
