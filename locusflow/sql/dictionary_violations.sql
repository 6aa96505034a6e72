WITH dict AS (
  SELECT dict_name, line_no,
         coalesce(string_split(t, ';')[1], '') AS chrom,
         string_split(t, ';')[2] AS custom_name
  FROM (SELECT dict_name, line_no,
               regexp_replace(CASE WHEN suffix(line, chr(13)) THEN line[1:length(line) - 1] ELSE line END, ';+$', '') AS t
        FROM dictionary_lines)
), k AS (
  SELECT dict_name, chrom, count(*) AS n, count(*) FILTER (WHERE custom_name IS NULL) AS n_missing
  FROM dict GROUP BY 1, 2
)
SELECT dict_name, chrom, 'repeated_key' AS problem, n AS n_lines FROM k WHERE n >= 2
UNION ALL
SELECT dict_name, chrom, 'missing_name', n_missing FROM k WHERE n_missing >= 1
