WITH l AS (
  SELECT file_path, line_no, line, CASE WHEN suffix(line, chr(13)) THEN line[1:length(line) - 1] ELSE line END AS t
  FROM vcf_lines
), d AS (
  SELECT file_path, line_no, line, string_split(t, chr(9)) AS f FROM l WHERE length(t) > 0 AND NOT starts_with(t, '#')
), h AS (
  SELECT file_path, max(greatest(len(string_split(t, chr(9))) - 9, 0)) AS n_names FROM l WHERE starts_with(t, '#CHROM') GROUP BY 1
), p AS (
  SELECT d.file_path, d.line_no, d.line,
    CASE WHEN len(f) < 8 THEN 'too_few_fields' WHEN NOT regexp_full_match(f[2], '[0-9]+') THEN 'bad_pos'
         WHEN greatest(len(f) - 9, 0) <> coalesce(h.n_names, 0) THEN 'sample_count' END AS problem
  FROM d LEFT JOIN h USING (file_path)
)
SELECT * FROM p WHERE problem IS NOT NULL
