WITH dict AS (
  SELECT dict_name, line_no,
         coalesce(string_split(t, ';')[1], '') AS chrom,
         string_split(t, ';')[2] AS custom_name
  FROM (SELECT dict_name, line_no,
               regexp_replace(CASE WHEN suffix(line, chr(13)) THEN line[1:length(line) - 1] ELSE line END, ';+$', '') AS t
        FROM dictionary_lines)
)
SELECT d.custom_name AS chrom, count(*) AS n_snps, avg(s.pos) AS avg_pos
FROM stored_snps s JOIN dict d ON s.chrom = d.chrom AND d.dict_name = 'release_v2'
GROUP BY 1
