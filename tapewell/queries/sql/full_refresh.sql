WITH {{parts/from_tapes}},
outputs(stage, output_name, n) AS (
    SELECT 1, 'production_root', count(*) FROM production_root
    UNION ALL SELECT 1, 'production_cycle', count(*) FROM production_cycle
    UNION ALL SELECT 1, 'production_report', count(*) FROM production_report
    UNION ALL SELECT 1, 'prev_production', count(*) FROM ({{tape_previous_reports}})
    UNION ALL SELECT 1, 'key_counts', count(DISTINCT seg_key) FROM ({{parts/records production_tape 102}})
    UNION ALL SELECT 2, 'p4_root', count(*) FROM p4_root
    UNION ALL SELECT 3, 'p5_organizations', count(*) FROM p5_organizations
    UNION ALL SELECT 4, 'wells_root', count(*) FROM wells_root
    UNION ALL SELECT 4, 'wells_completion', count(*) FROM wells_completion
    UNION ALL SELECT 4, 'wells_new_location', count(*) FROM wells_new_location
    UNION ALL SELECT 5, 'oil_production', count(*) FROM ({{build_oil_production}})
    UNION ALL SELECT 5, 'lease_operators', count(*) FROM ({{build_lease_operators}})
    UNION ALL SELECT 5, 'wells', count(*) FROM ({{build_wells}})
    UNION ALL SELECT 5, 'rrc_districts', count(*) FROM ({{parts/districts}})
    UNION ALL SELECT 6, view_name, row_count FROM ({{parts/view_row_counts}})
),
first_failure AS (
    SELECT list_position([
        production_tape_passes, p4_tape_passes, p5_tape_passes, wells_tape_passes,
        oil_production_passes AND lease_operators_passes AND wells_passes
    ], false)
    FROM ({{parts/stage_verdicts}})
)
SELECT output_name, written, if(written, n, NULL) AS row_count
FROM (SELECT *, coalesce(stage < (FROM first_failure), true) AS written FROM outputs)
