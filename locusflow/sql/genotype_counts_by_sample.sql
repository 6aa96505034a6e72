WITH r AS (SELECT DISTINCT ON (record_id) * FROM call_records),
c AS (SELECT r.record_id, r.file_path, r.line_no, r.chrom, r.pos, r.ref, r.alt, r.format, CAST(i - 1 AS INTEGER) AS idx, r.samples[i] AS value
      FROM r, range(1, len(r.samples) + 1) t(i)),
n AS (SELECT DISTINCT file_path, sample_names FROM vcf_files),
sc AS (SELECT c.*, n.sample_names[c.idx + 1] AS sample_id FROM c LEFT JOIN n USING (file_path)),
g AS (SELECT *, string_split(value, ':')[list_position(string_split(format, ':'), 'GT')] AS gt,
             string_split_regex(string_split(value, ':')[list_position(string_split(format, ':'), 'GT')], '[/|]') AS parts
      FROM sc),
gm AS (SELECT *, (gt IS NULL OR list_contains(parts, '.')) AS missing FROM g), k AS (
  SELECT sample_id,
    CASE WHEN missing THEN 'missing' WHEN list_bool_and([p = '0' FOR p IN parts]) THEN 'hom_ref'
         WHEN len(list_distinct(parts)) > 1 THEN 'het' ELSE 'hom_alt' END AS k
  FROM gm WHERE sample_id IS NOT NULL
)
SELECT sample_id, count(*) FILTER (WHERE k = 'het') AS n_het, count(*) FILTER (WHERE k = 'hom_alt') AS n_hom_alt,
       count(*) FILTER (WHERE k = 'hom_ref') AS n_hom_ref, count(*) FILTER (WHERE k = 'missing') AS n_missing
FROM k GROUP BY sample_id
