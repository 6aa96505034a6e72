WITH f AS (
  SELECT file_path, count(DISTINCT record_id) AS n_records,
         count(DISTINCT CASE WHEN pos IS NOT NULL THEN (chrom, pos) END) AS n_loci, max(line_no) AS max_line
  FROM call_records GROUP BY file_path
), m AS (SELECT DISTINCT file_path, CAST(len(sample_names) AS INTEGER) AS n_samples FROM vcf_files)
SELECT f.*, m.n_samples FROM f LEFT JOIN m USING (file_path)
