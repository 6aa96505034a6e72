WITH f AS (
  SELECT DISTINCT file_id, file_path,
         (epoch_us(received_at) - epoch_us(called_at)) / 3600000000.0 AS lag_hours FROM vcf_files
)
SELECT file_id, file_path, lag_hours, CASE WHEN lag_hours > 48 THEN 'late' ELSE 'before_call' END AS status
FROM f WHERE lag_hours > 48 OR lag_hours < 0
