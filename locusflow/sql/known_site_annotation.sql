WITH r AS (SELECT DISTINCT record_id, chrom, pos, upper(ref) AS uref, upper(alt) AS ualt FROM call_records WHERE pos IS NOT NULL),
k AS (SELECT chrom, pos, upper(ref) AS uref, upper(alt) AS ualt, count(DISTINCT panel) AS n, max(af) AS max_af
      FROM known_sites GROUP BY 1, 2, 3, 4)
SELECT r.record_id, k.n IS NOT NULL AS known, CAST(coalesce(k.n, 0) AS INTEGER) AS n_panels, k.max_af
FROM r LEFT JOIN k USING (chrom, pos, uref, ualt)
