SELECT chrom, CAST(count(DISTINCT pos) AS DOUBLE) AS approx_loci FROM call_records WHERE pos IS NOT NULL GROUP BY chrom
