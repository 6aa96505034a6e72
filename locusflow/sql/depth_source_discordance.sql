WITH r AS (
  SELECT DISTINCT record_id,
    TRY_CAST(nullif(regexp_extract(info, '(^|;)DP=([^;]*)', 2), '') AS INTEGER) AS info_dp,
    TRY_CAST(string_split(samples[1], ':')[list_position(string_split(format, ':'), 'DP')] AS INTEGER) AS format_dp
  FROM call_records
)
SELECT record_id, info_dp, format_dp, (info_dp >= 40) <> (format_dp >= 40) AS crosses_40
FROM r WHERE info_dp IS NOT NULL AND format_dp IS NOT NULL AND info_dp <> format_dp
