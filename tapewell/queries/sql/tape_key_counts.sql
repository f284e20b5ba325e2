WITH counts AS (
    SELECT tape, seg_key, count(*) AS record_count, sum(count(*)) OVER (PARTITION BY tape) AS total
    FROM ({{parts/all_records}})
    GROUP BY tape, seg_key
),
hundredths AS (SELECT *, record_count * 10000 // total AS below, record_count * 10000 % total AS rest FROM counts)
SELECT tape, seg_key, record_count,
       CASE WHEN 2 * rest < total THEN below WHEN 2 * rest > total THEN below + 1 ELSE below + below % 2 END
           / 100 AS pct,
       regexp_full_match(seg_key, CASE tape
           WHEN 'production_tape' THEN '0[1-9]|1[0-3]|2[2-4]'
           WHEN 'p4_tape' THEN '0[1-9]|[12][0-9]|30'
           WHEN 'p5_tape' THEN '1T|[AFHJKPRU] '
           ELSE '0[1-9]|1[0-9]|2[0-8]'
       END) AS is_known,
       if(is_known, segment_name, 'UNKNOWN KEY') AS segment_name
FROM hundredths
LEFT JOIN (VALUES $SEGMENT_NAMES) segment_names(tape, seg_key, segment_name) USING (tape, seg_key)
