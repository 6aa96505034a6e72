SELECT chrom, avg(pos) AS avg_pos FROM stored_snps GROUP BY chrom
