WITH r AS (
  SELECT record_id, file_path, line_no, chrom, pos, ref, alt,
         TRY_CAST(string_split(samples[1], ':')[list_position(string_split(format, ':'), 'DP')] AS INTEGER) AS dp
  FROM call_records WHERE pos IS NOT NULL
), firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY chrom, pos ORDER BY file_path, line_no, record_id) AS rn FROM r
  ) WHERE rn = 1
)
SELECT chrom, rank, pos, dp FROM (
  SELECT chrom, pos, dp, CAST(row_number() OVER (PARTITION BY chrom ORDER BY dp DESC, pos) AS INTEGER) AS rank
  FROM firsts WHERE dp IS NOT NULL
) WHERE rank <= 10
