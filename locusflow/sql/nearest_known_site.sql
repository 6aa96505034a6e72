WITH r AS (
  SELECT record_id, file_path, line_no, chrom, pos, ref, alt,
         TRY_CAST(string_split(samples[1], ':')[list_position(string_split(format, ':'), 'DP')] AS INTEGER) AS dp
  FROM call_records WHERE pos IS NOT NULL
), firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY chrom, pos ORDER BY file_path, line_no, record_id) AS rn FROM r
  ) WHERE rn = 1
), e AS (SELECT chrom, pos FROM firsts WHERE dp >= 40),
k AS (SELECT DISTINCT chrom, pos FROM known_sites),
c AS (
  SELECT e.chrom, e.pos, k.pos AS kpos,
         row_number() OVER (PARTITION BY e.chrom, e.pos ORDER BY abs(e.pos - k.pos), k.pos) AS rn
  FROM e LEFT JOIN k ON e.chrom = k.chrom
)
SELECT chrom, pos, kpos AS nearest_pos, abs(pos - kpos) AS distance FROM c WHERE rn = 1
