WITH p AS (
  SELECT DISTINCT file_path, chrom, pos FROM call_records
  WHERE pos IS NOT NULL AND length(ref) = 1 AND length(alt) = 1
), g AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR pos - prev > 10 THEN 1 ELSE 0 END)
            OVER (PARTITION BY file_path, chrom ORDER BY pos ROWS UNBOUNDED PRECEDING) AS isl
  FROM (SELECT *, lag(pos) OVER (PARTITION BY file_path, chrom ORDER BY pos) AS prev FROM p)
)
SELECT file_path, chrom, min(pos) AS start_pos, max(pos) AS end_pos, count(*) AS n_positions
FROM g GROUP BY file_path, chrom, isl HAVING count(*) >= 3
