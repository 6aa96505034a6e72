WITH l AS (
  SELECT file_path, line_no, line, CASE WHEN suffix(line, chr(13)) THEN line[1:length(line) - 1] ELSE line END AS t
  FROM vcf_lines
), d AS (
  SELECT file_path, line_no, line, string_split(t, chr(9)) AS f FROM l WHERE length(t) > 0 AND NOT starts_with(t, '#')
), r AS (
  SELECT file_path, line_no, f[1] AS chrom, CAST(f[2] AS BIGINT) AS pos, f[4] AS ref, f[5] AS alt,
    TRY_CAST(string_split(f[10], ':')[list_position(string_split(f[9], ':'), 'DP')] AS INTEGER) AS dp
  FROM d WHERE len(f) >= 10 AND regexp_full_match(f[2], '[0-9]+')
), firsts AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY chrom, pos ORDER BY file_path, line_no) AS rn FROM r) WHERE rn = 1
)
SELECT chrom, pos, dp, ref, alt FROM firsts WHERE dp >= 40
