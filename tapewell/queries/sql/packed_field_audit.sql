WITH fields(seg_key, field_name, start) AS (VALUES
    ('01', 'movable_balance_bbl', 11),
    ('01', 'beginning_oil_status_bbl', 16),
    ('01', 'beginning_csghd_status_mcf', 21),
    ('01', 'oldest_eom_balance_bbl', 26),
    ('02', 'daily_oil_prorated_allow', 6),
    ('02', 'daily_oil_exempt_allow', 11),
    ('02', 'daily_csh_prorated_allow', 16),
    ('02', 'daily_csh_exempt_allow', 21),
    ('02', 'oil_allowable_cycle_bbls', 26),
    ('02', 'csh_limit_cycle_mcf', 31),
    ('02', 'oil_ending_balance_bbl', 52),
    ('02', 'present_oil_status_bbl', 57),
    ('02', 'present_csghd_status_mcf', 62),
    ('03', 'oil_production_bbl', 6),
    ('03', 'casinghead_gas_mcf', 11),
    ('03', 'casinghead_gas_lift_mcf', 16)
),
found AS (
    SELECT seg_key, field_name, substr(h, 2 * start + 1, 10) = '4040404040' AS is_blank,
           CASE WHEN NOT is_blank THEN {{parts/packed start}} END AS number
    FROM fields LEFT JOIN ({{parts/records production_tape 102}}) USING (seg_key)
)
SELECT seg_key, field_name, count(is_blank) AS record_count, count(*) FILTER (is_blank) AS blank_count,
       count(*) FILTER (NOT is_blank AND number IS NULL) AS undecodable_count,
       count(*) FILTER (number < 0) AS negative_count,
       min(number) AS min_value, max(number) AS max_value, sum(number)::BIGINT AS sum_value
FROM found
GROUP BY ALL
