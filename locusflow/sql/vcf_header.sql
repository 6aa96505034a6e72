WITH l AS (
  SELECT file_path, line_no, CASE WHEN suffix(line, chr(13)) THEN line[1:length(line) - 1] ELSE line END AS t FROM vcf_lines
), decl AS (
  SELECT file_path, line_no, 0 AS idx,
    CASE WHEN starts_with(t, '##INFO=<') THEN 'INFO' WHEN starts_with(t, '##FORMAT=<') THEN 'FORMAT'
         WHEN starts_with(t, '##FILTER=<') THEN 'FILTER' WHEN starts_with(t, '##contig=<') THEN 'contig' END AS kind,
    CASE WHEN regexp_matches(t, '[<,]ID=') THEN regexp_extract(t, '[<,]ID=([^,>]*)', 1) END AS id,
    CASE WHEN regexp_matches(t, '[<,]Number=') THEN regexp_extract(t, '[<,]Number=([^,>]*)', 1) END AS number,
    CASE WHEN regexp_matches(t, '[<,]Type=') THEN regexp_extract(t, '[<,]Type=([^,>]*)', 1) END AS type,
    TRY_CAST(CASE WHEN regexp_matches(t, '[<,]length=') THEN regexp_extract(t, '[<,]length=([^,>]*)', 1) END AS BIGINT) AS length
  FROM l
), samples AS (
  SELECT file_path, line_no, CAST(i - 10 AS INTEGER) AS idx, 'sample' AS kind, string_split(t, chr(9))[i] AS id,
         NULL::VARCHAR AS number, NULL::VARCHAR AS type, NULL::BIGINT AS length
  FROM l, range(10, len(string_split(t, chr(9))) + 1) r(i) WHERE starts_with(t, '#CHROM')
)
SELECT file_path, line_no, CAST(idx AS INTEGER) AS idx, kind, id, number, type, length FROM decl WHERE kind IS NOT NULL
UNION ALL SELECT * FROM samples
