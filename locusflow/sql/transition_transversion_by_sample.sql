WITH r AS (SELECT DISTINCT ON (record_id) * FROM call_records),
c AS (SELECT r.record_id, r.file_path, r.line_no, r.chrom, r.pos, r.ref, r.alt, r.format, CAST(i - 1 AS INTEGER) AS idx, r.samples[i] AS value
      FROM r, range(1, len(r.samples) + 1) t(i)),
n AS (SELECT DISTINCT file_path, sample_names FROM vcf_files),
sc AS (SELECT c.*, n.sample_names[c.idx + 1] AS sample_id FROM c LEFT JOIN n USING (file_path)),
g AS (SELECT *, string_split(value, ':')[list_position(string_split(format, ':'), 'GT')] AS gt,
             string_split_regex(string_split(value, ':')[list_position(string_split(format, ':'), 'GT')], '[/|]') AS parts
      FROM sc),
gm AS (SELECT *, (gt IS NULL OR list_contains(parts, '.')) AS missing FROM g), k AS (
  SELECT sample_id, ref || alt IN ('AG', 'GA', 'CT', 'TC') AS ts FROM gm
  WHERE sample_id IS NOT NULL AND ref IN ('A', 'C', 'G', 'T') AND alt IN ('A', 'C', 'G', 'T')
    AND NOT missing AND list_bool_or([p <> '0' FOR p IN parts])
)
SELECT sample_id, count(*) FILTER (WHERE ts) AS n_ts, count(*) FILTER (WHERE NOT ts) AS n_tv,
       CASE WHEN count(*) FILTER (WHERE NOT ts) > 0 THEN count(*) FILTER (WHERE ts) / count(*) FILTER (WHERE NOT ts) END AS ts_tv
FROM k GROUP BY sample_id
