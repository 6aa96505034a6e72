WITH r AS (SELECT DISTINCT ON (record_id) * FROM call_records),
c AS (SELECT r.record_id, r.file_path, r.line_no, r.chrom, r.pos, r.ref, r.alt, r.format, CAST(i - 1 AS INTEGER) AS idx, r.samples[i] AS value
      FROM r, range(1, len(r.samples) + 1) t(i)),
n AS (SELECT DISTINCT file_path, sample_names FROM vcf_files),
sc AS (SELECT c.*, n.sample_names[c.idx + 1] AS sample_id FROM c LEFT JOIN n USING (file_path)),
g AS (SELECT *, string_split(value, ':')[list_position(string_split(format, ':'), 'GT')] AS gt,
             string_split_regex(string_split(value, ':')[list_position(string_split(format, ':'), 'GT')], '[/|]') AS parts
      FROM sc),
gm AS (SELECT *, (gt IS NULL OR list_contains(parts, '.')) AS missing FROM g), d AS (
  SELECT sample_id, TRY_CAST(string_split(value, ':')[list_position(string_split(format, ':'), 'DP')] AS INTEGER) AS dp
  FROM gm WHERE sample_id IS NOT NULL
)
SELECT sample_id, count(*) AS n_calls, min(dp) AS min_dp, max(dp) AS max_dp, avg(dp) AS mean_dp,
       CAST(quantile_disc(dp, 0.5) AS INTEGER) AS median_dp
FROM d WHERE dp IS NOT NULL GROUP BY sample_id
