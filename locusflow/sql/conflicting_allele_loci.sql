SELECT chrom, pos, list_sort(list(DISTINCT ref || '>' || alt)) AS alleles
FROM call_records WHERE pos IS NOT NULL GROUP BY chrom, pos HAVING count(DISTINCT (ref, alt)) > 1
