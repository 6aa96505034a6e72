-- Call rate, genotype counts, allele frequency and Hardy-Weinberg chi-square of the reference cohort's variants.
WITH names AS (SELECT len(sample_names) AS n_names FROM cohort_files WHERE cohort = 'reference'),
firsts AS (
  SELECT * FROM cohort_records WHERE cohort = 'reference' AND NOT contains(alt, ',')
  QUALIFY row_number() OVER (PARTITION BY chrom, pos, ref, alt ORDER BY record_id) = 1
), cells AS (
  SELECT chrom, pos, ref, alt, i, string_split_regex(string_split(samples[i], ':')[list_position(string_split(format, ':'), 'GT')], '[/|]') AS p
  FROM firsts, (SELECT unnest(range(1, n_names + 1)) AS i FROM names)
), called AS (
  SELECT chrom, pos, ref, alt, CASE WHEN len(p) = 2 AND p[1] IN ('0', '1') AND p[2] IN ('0', '1') THEN p[1]::int + p[2]::int END AS g FROM cells
), counts AS (
  SELECT chrom, pos, ref, alt, count(g) AS n, count(*) FILTER (g = 0) AS n0, count(*) FILTER (g = 1) AS n1, count(*) FILTER (g = 2) AS n2,
    avg(g) / 2 AS q
  FROM called GROUP BY ALL
)
SELECT chrom, pos, ref, alt, n / n_names AS call_rate, n0, n1, n2, q,
  CASE WHEN q > 0 AND q < 1 THEN (n0 - n*(1-q)^2)^2 / (n*(1-q)^2) + (n1 - 2*n*q*(1-q))^2 / (2*n*q*(1-q)) + (n2 - n*q^2)^2 / (n*q^2) END
FROM counts, names
