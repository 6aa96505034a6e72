SELECT DISTINCT record_id, file_path, line_no, pos, ref, alt FROM call_records
WHERE chrom = 'px1ch03' AND pos <= 2000000 AND pos + length(ref) - 1 >= 1000000
