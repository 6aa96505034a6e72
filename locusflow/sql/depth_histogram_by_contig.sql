WITH r AS (
  SELECT DISTINCT record_id, chrom,
    TRY_CAST(string_split(samples[1], ':')[list_position(string_split(format, ':'), 'DP')] AS INTEGER) AS dp
  FROM call_records
)
SELECT chrom, CAST(floor(dp / 10) * 10 AS INTEGER) AS bin, count(*) AS n_records FROM r GROUP BY 1, 2
