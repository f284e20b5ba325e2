WITH sizes(tape, record_length, total_bytes, whole_records) AS (
    SELECT 'production_tape', 102, sum(octet_length(record)), count_if(octet_length(record) = 102) FROM production_tape
    UNION ALL SELECT 'p4_tape', 92, sum(octet_length(record)), count_if(octet_length(record) = 92) FROM p4_tape
    UNION ALL SELECT 'p5_tape', 350, sum(octet_length(record)), count_if(octet_length(record) = 350) FROM p5_tape
    UNION ALL SELECT 'wells_tape', 247, sum(octet_length(record)), count_if(octet_length(record) = 247) FROM wells_tape
)
SELECT tape, record_length, total_bytes, total_bytes // record_length AS expected_records,
       total_bytes % record_length AS remainder_bytes, whole_records,
       remainder_bytes = 0 AS is_aligned, whole_records = expected_records AS is_complete
FROM (SELECT tape, record_length, coalesce(COLUMNS('total_bytes|whole_records'), 0)::BIGINT FROM sizes)
