-- Fst of each two cohorts over their common variants, with a block jackknife standard error.
WITH firsts AS (
  SELECT * FROM cohort_records WHERE NOT contains(alt, ',')
  QUALIFY row_number() OVER (PARTITION BY cohort, chrom, pos, ref, alt ORDER BY record_id) = 1
), cells AS (
  SELECT cohort, chrom, pos, ref, alt, list_position(string_split(format, ':'), 'GT') AS place, unnest(samples) AS s FROM firsts
), codes AS (
  SELECT cohort, chrom, pos, ref, alt, unnest(string_split_regex(string_split(s, ':')[place], '[/|]')) AS code FROM cells
), freqs AS (
  SELECT cohort, chrom, pos, ref, alt, count(*) AS n, avg((code = '1')::int) AS p
  FROM codes WHERE code IN ('0', '1') GROUP BY ALL HAVING count(*) >= 2
), terms AS (
  SELECT a.cohort AS cohort_a, b.cohort AS cohort_b, chrom, (pos - 1) // 5000000 AS block,
    (a.p - b.p)^2 - a.p * (1 - a.p) / (a.n - 1) - b.p * (1 - b.p) / (b.n - 1) AS num, a.p * (1 - b.p) + b.p * (1 - a.p) AS den
  FROM freqs a JOIN freqs b USING (chrom, pos, ref, alt) WHERE a.cohort < b.cohort
), blocks AS (SELECT DISTINCT cohort_a, cohort_b, chrom, block FROM terms),
without AS (
  SELECT k.cohort_a, k.cohort_b, sum(num) / nullif(sum(den), 0) AS f
  FROM blocks k LEFT JOIN terms t ON t.cohort_a = k.cohort_a AND t.cohort_b = k.cohort_b AND (t.chrom, t.block) <> (k.chrom, k.block)
  GROUP BY k.cohort_a, k.cohort_b, k.chrom, k.block
), errors AS (
  SELECT cohort_a, cohort_b, count(*) AS b, CASE WHEN count(*) > 1 AND count(f) = count(*) THEN sqrt((count(*) - 1) * var_pop(f)) END AS std_error
  FROM without GROUP BY ALL
), totals AS (SELECT cohort_a, cohort_b, count(*) AS n, sum(num) / nullif(sum(den), 0) AS fst FROM terms GROUP BY ALL)
SELECT cohort_a, cohort_b, n, b, fst, std_error FROM totals JOIN errors USING (cohort_a, cohort_b)
