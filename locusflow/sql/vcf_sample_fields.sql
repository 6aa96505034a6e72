WITH r AS (SELECT DISTINCT ON (record_id) * FROM call_records),
c AS (SELECT r.record_id, r.file_path, r.line_no, r.chrom, r.pos, r.ref, r.alt, r.format, CAST(i - 1 AS INTEGER) AS idx, r.samples[i] AS value
      FROM r, range(1, len(r.samples) + 1) t(i)),
n AS (SELECT DISTINCT file_path, sample_names FROM vcf_files),
sc AS (SELECT c.*, n.sample_names[c.idx + 1] AS sample_id FROM c LEFT JOIN n USING (file_path)),
g AS (SELECT *, string_split(value, ':')[list_position(string_split(format, ':'), 'GT')] AS gt,
             string_split_regex(string_split(value, ':')[list_position(string_split(format, ':'), 'GT')], '[/|]') AS parts
      FROM sc),
gm AS (SELECT *, (gt IS NULL OR list_contains(parts, '.')) AS missing FROM g)
SELECT record_id, idx, sample_id,
  nullif(gt, '.') AS gt,
  CASE WHEN nullif(string_split(value, ':')[list_position(string_split(format, ':'), 'AD')], '.') IS NOT NULL
        AND list_bool_and([TRY_CAST(x AS INTEGER) IS NOT NULL FOR x IN string_split(string_split(value, ':')[list_position(string_split(format, ':'), 'AD')], ',')])
       THEN [TRY_CAST(x AS INTEGER) FOR x IN string_split(string_split(value, ':')[list_position(string_split(format, ':'), 'AD')], ',')] END AS ad,
  TRY_CAST(string_split(value, ':')[list_position(string_split(format, ':'), 'DP')] AS INTEGER) AS dp,
  TRY_CAST(string_split(value, ':')[list_position(string_split(format, ':'), 'GQ')] AS INTEGER) AS gq,
  CASE WHEN nullif(string_split(value, ':')[list_position(string_split(format, ':'), 'PL')], '.') IS NOT NULL
        AND list_bool_and([TRY_CAST(x AS INTEGER) IS NOT NULL FOR x IN string_split(string_split(value, ':')[list_position(string_split(format, ':'), 'PL')], ',')])
       THEN [TRY_CAST(x AS INTEGER) FOR x IN string_split(string_split(value, ':')[list_position(string_split(format, ':'), 'PL')], ',')] END AS pl
FROM gm
