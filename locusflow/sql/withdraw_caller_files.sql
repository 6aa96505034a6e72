-- Loci of the extraction at depth 40 that change when the files of caller 'callerY 1.0' are withdrawn.
WITH calls AS (
  SELECT *, TRY_CAST(string_split(samples[1], ':')[list_position(string_split(format, ':'), 'DP')] AS INTEGER) AS dp,
    file_path IN (SELECT file_path FROM vcf_files WHERE caller = 'callerY 1.0') AS withdrawn
  FROM call_records WHERE pos IS NOT NULL
), before AS (
  SELECT * FROM (SELECT * FROM calls QUALIFY row_number() OVER (PARTITION BY chrom, pos ORDER BY file_path, line_no, record_id) = 1) WHERE dp >= 40
), after AS (
  SELECT * FROM (
    SELECT * FROM calls WHERE NOT withdrawn QUALIFY row_number() OVER (PARTITION BY chrom, pos ORDER BY file_path, line_no, record_id) = 1
  ) WHERE dp >= 40
)
SELECT coalesce(a.chrom, b.chrom) AS chrom, coalesce(a.pos, b.pos) AS pos,
  CASE WHEN a.chrom IS NULL THEN 'removed' WHEN b.chrom IS NULL THEN 'added' ELSE 'replaced' END AS change, a.dp, a.ref, a.alt
FROM after a FULL JOIN before b ON a.chrom = b.chrom AND a.pos = b.pos
WHERE a.chrom IS NULL OR b.chrom IS NULL OR (a.dp, a.ref, a.alt) <> (b.dp, b.ref, b.alt)
