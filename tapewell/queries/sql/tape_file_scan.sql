SELECT tape, row_number() OVER (PARTITION BY tape ORDER BY ordinal) - 1 AS record_index, h AS record_hex
FROM ({{parts/all_records}})
