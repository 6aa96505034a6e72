WITH r AS (SELECT DISTINCT ON (record_id) * FROM call_records),
c AS (SELECT r.record_id, r.file_path, r.line_no, r.chrom, r.pos, r.ref, r.alt, r.format, CAST(i - 1 AS INTEGER) AS idx, r.samples[i] AS value
      FROM r, range(1, len(r.samples) + 1) t(i)),
n AS (SELECT DISTINCT file_path, sample_names FROM vcf_files),
sc AS (SELECT c.*, n.sample_names[c.idx + 1] AS sample_id FROM c LEFT JOIN n USING (file_path)),
g AS (SELECT *, string_split(value, ':')[list_position(string_split(format, ':'), 'GT')] AS gt,
             string_split_regex(string_split(value, ':')[list_position(string_split(format, ':'), 'GT')], '[/|]') AS parts
      FROM sc),
gm AS (SELECT *, (gt IS NULL OR list_contains(parts, '.')) AS missing FROM g),
first_g AS (
  SELECT sample_id, chrom, pos, arg_min(len(list_filter(parts, lambda p: p <> '0')), (file_path, line_no, record_id)) AS g
  FROM gm
  WHERE sample_id IS NOT NULL AND pos IS NOT NULL AND length(ref) = 1 AND length(alt) = 1 AND NOT missing AND len(parts) = 2
  GROUP BY 1, 2, 3
)
SELECT * FROM (
  SELECT a.sample_id AS sample_a, b.sample_id AS sample_b, count(*) AS n_shared, avg((2 - abs(a.g - b.g)) / 2) AS ibs
  FROM first_g a JOIN first_g b ON a.chrom = b.chrom AND a.pos = b.pos AND a.sample_id < b.sample_id
  GROUP BY 1, 2
) WHERE n_shared >= 100 AND ibs >= 0.98
