WITH dict AS (
  SELECT dict_name, line_no,
         coalesce(string_split(t, ';')[1], '') AS chrom,
         string_split(t, ';')[2] AS custom_name
  FROM (SELECT dict_name, line_no,
               regexp_replace(CASE WHEN suffix(line, chr(13)) THEN line[1:length(line) - 1] ELSE line END, ';+$', '') AS t
        FROM dictionary_lines)
)
SELECT dict_name, CAST(line_no AS INTEGER) AS line_no, chrom, custom_name FROM dict
