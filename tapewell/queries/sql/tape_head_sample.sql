SELECT tape, ordinal, seg_key, h AS record_hex
FROM ({{parts/all_records}})
QUALIFY row_number() OVER (PARTITION BY tape ORDER BY ordinal) <= 500
