SELECT chrom, pos, count(*) AS n_rows, count(DISTINCT (dp, ref, alt)) AS n_distinct,
       count(DISTINCT (dp, ref, alt)) > 1 AS conflicting
FROM stored_snps GROUP BY chrom, pos HAVING count(*) >= 2
