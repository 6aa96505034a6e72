SELECT chrom, count(*) AS n_snps FROM stored_snps GROUP BY chrom
