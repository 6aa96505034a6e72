-- Stretches of at least 10 homozygous genotypes per sample and contig; missing genotypes don't count.
WITH firsts AS (
  SELECT * FROM cohort_records QUALIFY row_number() OVER (PARTITION BY cohort, chrom, pos, ref, alt ORDER BY record_id) = 1
), cells AS (
  SELECT cohort, chrom, pos, ref, alt, i, sample_names[i] AS sample_id,
    string_split_regex(string_split(samples[i], ':')[list_position(string_split(format, ':'), 'GT')], '[/|]') AS p
  FROM firsts JOIN (SELECT cohort, sample_names, unnest(range(1, len(sample_names) + 1)) AS i FROM cohort_files) USING (cohort)
), known AS (
  SELECT *, CASE WHEN len(list_distinct(p)) > 1 THEN 1 ELSE 0 END AS het FROM cells WHERE p IS NOT NULL AND NOT list_contains(p, '.')
), marked AS (
  SELECT *, sum(het) OVER (PARTITION BY cohort, i, chrom ORDER BY pos, ref, alt) AS run FROM known
)
SELECT cohort, (i - 1)::int, sample_id, chrom, min(pos), max(pos), count(*)
FROM marked WHERE het = 0 GROUP BY cohort, i, sample_id, chrom, run HAVING count(*) >= 10
