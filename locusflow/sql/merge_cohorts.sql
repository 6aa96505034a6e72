-- Every variant of any cohort, with a GT:DP text for each sample of all cohorts.
WITH firsts AS (
  SELECT *, string_split(format, ':') AS keys FROM cohort_records
  QUALIFY row_number() OVER (PARTITION BY cohort, chrom, pos, ref, alt ORDER BY record_id) = 1
), names AS (SELECT cohort, unnest(range(1, len(sample_names) + 1)) AS i FROM cohort_files),
variants AS (SELECT DISTINCT chrom, pos, ref, alt FROM firsts),
cells AS (
  SELECT v.chrom, v.pos, v.ref, v.alt, n.cohort, n.i,
    coalesce(string_split(f.samples[n.i], ':')[list_position(f.keys, 'GT')], './.') || ':' ||
    coalesce(string_split(f.samples[n.i], ':')[list_position(f.keys, 'DP')], '.') AS cell
  FROM variants v CROSS JOIN names n
  LEFT JOIN firsts f ON f.cohort = n.cohort AND f.chrom = v.chrom AND f.pos = v.pos AND f.ref = v.ref AND f.alt = v.alt
)
SELECT chrom, pos, ref, alt, list(cell ORDER BY cohort, i) AS samples FROM cells GROUP BY ALL
