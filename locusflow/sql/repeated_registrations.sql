SELECT 'file' AS kind, file_path AS name, count(*) AS n FROM vcf_files GROUP BY file_path HAVING count(*) > 1
UNION ALL
SELECT 'sample', s, count(DISTINCT file_path) FROM (SELECT file_path, unnest(sample_names) AS s FROM vcf_files)
GROUP BY s HAVING count(DISTINCT file_path) > 1
