WITH r AS (SELECT DISTINCT record_id, chrom, pos, ref, alt FROM call_records),
p AS (
  SELECT r.record_id, r.chrom, r.pos,
    CASE WHEN r.pos IS NULL THEN 'no_position'
         WHEN c.chrom IS NULL THEN 'unknown_contig'
         WHEN r.pos < 1 OR r.pos > c.length THEN 'out_of_range'
         WHEN NOT regexp_full_match(r.ref, '[ACGTN]+')
              OR NOT list_bool_and([regexp_full_match(x, '[ACGTN]+') OR x = '*' FOR x IN string_split(r.alt, ',')])
           THEN 'bad_allele' END AS problem
  FROM r LEFT JOIN contig_catalog c ON r.chrom = c.chrom
)
SELECT * FROM p WHERE problem IS NOT NULL
