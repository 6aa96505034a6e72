WITH r AS (
  SELECT record_id, file_path, line_no, chrom, pos, ref, alt,
         TRY_CAST(string_split(samples[1], ':')[list_position(string_split(format, ':'), 'DP')] AS INTEGER) AS dp
  FROM call_records WHERE pos IS NOT NULL
), firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY chrom, pos ORDER BY file_path, line_no, record_id) AS rn FROM r
  ) WHERE rn = 1
), dict AS (
  SELECT dict_name, line_no,
         coalesce(string_split(t, ';')[1], '') AS chrom,
         string_split(t, ';')[2] AS custom_name
  FROM (SELECT dict_name, line_no,
               regexp_replace(CASE WHEN suffix(line, chr(13)) THEN line[1:length(line) - 1] ELSE line END, ';+$', '') AS t
        FROM dictionary_lines)
)
SELECT d.custom_name AS chrom, count(*) AS n_snps, avg(f.pos) AS avg_pos
FROM firsts f JOIN dict d ON f.chrom = d.chrom AND d.dict_name = 'release_v2'
WHERE f.dp >= 40
GROUP BY d.custom_name
