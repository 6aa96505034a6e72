WITH r AS (SELECT DISTINCT record_id, info FROM call_records)
SELECT record_id,
  TRY_CAST(nullif(regexp_extract(info, '(^|;)DP=([^;]*)', 2), '') AS INTEGER) AS dp,
  TRY_CAST(nullif(regexp_extract(info, '(^|;)FS=([^;]*)', 2), '') AS DOUBLE) AS fs,
  TRY_CAST(nullif(regexp_extract(info, '(^|;)MQ=([^;]*)', 2), '') AS DOUBLE) AS mq,
  TRY_CAST(nullif(regexp_extract(info, '(^|;)MQRankSum=([^;]*)', 2), '') AS DOUBLE) AS mq_rank_sum,
  TRY_CAST(nullif(regexp_extract(info, '(^|;)QD=([^;]*)', 2), '') AS DOUBLE) AS qd,
  TRY_CAST(nullif(regexp_extract(info, '(^|;)ReadPosRankSum=([^;]*)', 2), '') AS DOUBLE) AS read_pos_rank_sum,
  TRY_CAST(nullif(regexp_extract(info, '(^|;)FractionInformativeReads=([^;]*)', 2), '') AS DOUBLE) AS fraction_informative_reads,
  coalesce(list_contains(string_split(info, ';'), 'DB'), false) AS db
FROM r
