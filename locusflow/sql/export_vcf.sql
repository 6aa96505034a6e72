-- The stored variant table as lines of VCF text.
WITH lines AS (
  SELECT 0 AS part, '##fileformat=VCFv4.1' AS line, NULL AS rank, NULL AS chrom, NULL AS pos, NULL AS ref, NULL AS alt, NULL AS dp
  UNION ALL SELECT 1, '##INFO=<ID=DP,Number=1,Type=Integer,Description="Read depth">', NULL, NULL, NULL, NULL, NULL, NULL
  UNION ALL SELECT 2, '##contig=<ID=' || chrom || ',length=' || length || '>', rank, chrom, NULL, NULL, NULL, NULL FROM contig_catalog
  UNION ALL SELECT 3, concat_ws(chr(9), '#CHROM', 'POS', 'ID', 'REF', 'ALT', 'QUAL', 'FILTER', 'INFO'), NULL, NULL, NULL, NULL, NULL, NULL
  UNION ALL SELECT 4, concat_ws(chr(9), s.chrom, pos, '.', ref, alt, '.', '.', 'DP=' || dp), rank, s.chrom, pos, ref, alt, dp
    FROM stored_snps s LEFT JOIN contig_catalog c ON s.chrom = c.chrom
)
SELECT row_number() OVER (ORDER BY part, rank NULLS LAST, chrom, pos, ref, alt, dp), line FROM lines
