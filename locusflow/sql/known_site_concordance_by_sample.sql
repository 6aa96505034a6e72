WITH r AS (SELECT DISTINCT ON (record_id) * FROM call_records),
c AS (SELECT r.record_id, r.file_path, r.line_no, r.chrom, r.pos, r.ref, r.alt, r.format, CAST(i - 1 AS INTEGER) AS idx, r.samples[i] AS value
      FROM r, range(1, len(r.samples) + 1) t(i)),
n AS (SELECT DISTINCT file_path, sample_names FROM vcf_files),
sc AS (SELECT c.*, n.sample_names[c.idx + 1] AS sample_id FROM c LEFT JOIN n USING (file_path)),
g AS (SELECT *, string_split(value, ':')[list_position(string_split(format, ':'), 'GT')] AS gt,
             string_split_regex(string_split(value, ':')[list_position(string_split(format, ':'), 'GT')], '[/|]') AS parts
      FROM sc),
gm AS (SELECT *, (gt IS NULL OR list_contains(parts, '.')) AS missing FROM g), k AS (SELECT DISTINCT chrom, pos, upper(ref) AS uref, upper(alt) AS ualt FROM known_sites),
carried AS (
  SELECT gm.sample_id, k.chrom IS NOT NULL AS known FROM gm
  LEFT JOIN k ON gm.chrom = k.chrom AND gm.pos = k.pos AND upper(gm.ref) = k.uref AND upper(gm.alt) = k.ualt
  WHERE gm.sample_id IS NOT NULL AND length(gm.ref) = 1 AND length(gm.alt) = 1
    AND NOT missing AND list_bool_or([p <> '0' FOR p IN parts])
)
SELECT sample_id, count(*) AS n_carried, count(*) FILTER (WHERE known) AS n_known,
       count(*) FILTER (WHERE known) / count(*) AS known_fraction
FROM carried GROUP BY sample_id
