WITH r AS (SELECT DISTINCT record_id, chrom, pos, ref, alt FROM call_records)
SELECT record_id, CAST(i AS INTEGER) AS allele_idx, chrom, pos, ref, string_split(alt, ',')[i] AS alt
FROM r, range(1, len(string_split(alt, ',')) + 1) t(i)
