SELECT DISTINCT record_id, chrom, pos, ref, alt, qual FROM call_records
WHERE (filter IS NULL OR filter = 'PASS') AND qual >= 30 AND length(ref) = 1 AND length(alt) = 1
