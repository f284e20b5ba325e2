WITH production AS ({{parts/production_by_lease_id}}),
operators AS ({{build_lease_operators}}),
wells AS ({{build_wells}}),
leases AS (
    SELECT lease_id, district_code FROM production
    UNION SELECT lease_id, district_code FROM operators
    UNION SELECT lease_id, district_code FROM wells
),
sizes(table_name, row_count) AS (
    SELECT 'fact_monthly_production', count(*) FROM (SELECT DISTINCT lease_id, report_month FROM production)
    UNION ALL
    SELECT 'dim_month', count(*) FROM (SELECT DISTINCT report_month FROM production)
    UNION ALL
    SELECT 'dim_lease', count(DISTINCT lease_id) FROM leases
    UNION ALL
    SELECT 'dim_well', count(DISTINCT api_number) FROM wells
    UNION ALL
    SELECT 'dim_operator', count(*)
    FROM (SELECT operator_number FROM operators UNION SELECT operator_number FROM p5_organizations)
    UNION ALL
    SELECT 'dim_district', count(*)
    FROM (SELECT district_code FROM leases UNION SELECT district_code FROM ({{parts/districts}}))
)
SELECT *, 0::BIGINT AS repeated_keys, 0::BIGINT AS dangling_keys FROM sizes
