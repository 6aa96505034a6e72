SELECT chrom, count(*) AS n_snps, avg(pos) AS avg_pos FROM stored_snps GROUP BY chrom
