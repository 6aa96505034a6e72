WITH fresh AS (
  WITH r AS (
    SELECT record_id, file_path, line_no, chrom, pos, ref, alt,
           TRY_CAST(string_split(samples[1], ':')[list_position(string_split(format, ':'), 'DP')] AS INTEGER) AS dp
    FROM call_records WHERE pos IS NOT NULL
  ), firsts AS (
    SELECT * FROM (
      SELECT *, row_number() OVER (PARTITION BY chrom, pos ORDER BY file_path, line_no, record_id) AS rn FROM r
    ) WHERE rn = 1
  )
  SELECT chrom, pos, dp, ref, alt FROM firsts WHERE dp >= 30
), compared AS (
  SELECT coalesce(f.chrom, s.chrom) AS chrom, coalesce(f.pos, s.pos) AS pos,
         any_value(f.dp) AS dp, any_value(f.ref) AS ref, any_value(f.alt) AS alt,
         count(f.chrom) > 0 AS in_fresh, count(s.chrom) > 0 AS in_stored,
         coalesce(bool_or(s.ref = f.ref AND s.alt = f.alt), false) AS same_alleles,
         coalesce(bool_or(s.ref = f.ref AND s.alt = f.alt AND s.dp = f.dp), false) AS same_row
  FROM fresh f FULL JOIN stored_snps s ON f.chrom = s.chrom AND f.pos = s.pos
  GROUP BY 1, 2
)
SELECT chrom, pos,
       CASE WHEN NOT in_stored THEN 'gained' WHEN NOT in_fresh THEN 'lost'
            WHEN NOT same_alleles THEN 'alleles' ELSE 'depth' END AS status,
       dp, ref, alt
FROM compared WHERE NOT same_row
