WITH {{parts/from_tapes}},
verdicts AS MATERIALIZED ({{parts/stage_verdicts}}),
outputs(table_name, written, n, total) AS (
    SELECT 'oil_production', (SELECT production_tape_passes AND oil_production_passes FROM verdicts),
           count(*), sum(oil_production_bbl)
    FROM ({{build_oil_production}})
    UNION ALL
    SELECT 'lease_operators', (SELECT p4_tape_passes AND p5_tape_passes AND lease_operators_passes FROM verdicts),
           count(*), count(organization_name)
    FROM ({{build_lease_operators}})
    UNION ALL
    SELECT 'wells', (SELECT wells_tape_passes AND wells_passes FROM verdicts), count(*), sum(total_depth_ft)
    FROM ({{build_wells}})
    UNION ALL
    SELECT 'rrc_districts', true, count(*), 0 FROM ({{parts/districts}})
)
SELECT table_name, written, if(written, n, NULL) AS row_count,
       if(written, coalesce(total, 0), NULL)::BIGINT AS control_total
FROM outputs
