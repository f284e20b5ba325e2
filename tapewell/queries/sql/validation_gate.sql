WITH reports AS (
    SELECT 'production' AS source_name, * FROM ({{validate_production_root}})
    UNION ALL SELECT 'production', * FROM ({{validate_production_cycle}})
    UNION ALL SELECT 'production', * FROM ({{validate_production_report}})
    UNION ALL SELECT 'p4', * FROM ({{validate_p4_root}})
    UNION ALL SELECT 'p5', * FROM ({{validate_p5_organizations}})
    UNION ALL SELECT 'wells', * FROM ({{validate_wells_root}})
    UNION ALL SELECT 'wells', * FROM ({{validate_wells_completion}})
    UNION ALL SELECT 'wells', * FROM ({{validate_wells_location}})
),
sizes AS (
    SELECT split_part(table_name, '_', 1) AS source_name, sum(row_count) AS n FROM ({{profile_duplicates}}) GROUP BY ALL
)
SELECT source_name, count(*) FILTER (severity = 'hard' AND NOT passed) AS hard_failed,
       count(*) FILTER (severity = 'soft' AND NOT passed) AS soft_failed,
       hard_failed = 0 AS is_stored, if(is_stored, n, 0)::BIGINT AS rows_stored
FROM reports JOIN sizes USING (source_name)
GROUP BY source_name, n
