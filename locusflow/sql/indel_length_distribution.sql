WITH r AS (SELECT DISTINCT record_id, ref, alt FROM call_records)
SELECT CAST(length(alt) - length(ref) AS INTEGER) AS length, count(*) AS n_records
FROM r WHERE NOT contains(alt, ',') AND length(alt) <> length(ref) GROUP BY 1
