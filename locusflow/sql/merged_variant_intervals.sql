WITH r AS (SELECT DISTINCT record_id, chrom, pos, pos + length(ref) - 1 AS e FROM call_records WHERE pos IS NOT NULL),
o AS (
  SELECT *, max(e) OVER (PARTITION BY chrom ORDER BY pos, e, record_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
  FROM r
), g AS (
  SELECT *, sum(CASE WHEN reach IS NULL OR pos > reach THEN 1 ELSE 0 END)
            OVER (PARTITION BY chrom ORDER BY pos, e, record_id ROWS UNBOUNDED PRECEDING) AS isl
  FROM o
)
SELECT chrom, min(pos) AS start_pos, max(e) AS end_pos, count(*) AS n_records FROM g GROUP BY chrom, isl
