WITH l AS (
  SELECT file_path, line_no, line, CASE WHEN suffix(line, chr(13)) THEN line[1:length(line) - 1] ELSE line END AS t
  FROM vcf_lines
), d AS (
  SELECT file_path, line_no, line, string_split(t, chr(9)) AS f FROM l WHERE length(t) > 0 AND NOT starts_with(t, '#')
)
SELECT file_path, line_no, f[1] AS chrom, TRY_CAST(f[2] AS BIGINT) AS pos, nullif(f[3], '.') AS id, f[4] AS ref, f[5] AS alt,
       TRY_CAST(nullif(f[6], '.') AS DOUBLE) AS qual, nullif(f[7], '.') AS filter, nullif(f[8], '.') AS info,
       nullif(f[9], '.') AS format, CASE WHEN len(f) > 9 THEN f[10:] ELSE []::VARCHAR[] END AS samples
FROM d WHERE len(f) >= 8 AND regexp_full_match(f[2], '[0-9]+')
