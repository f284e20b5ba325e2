WITH oil_production AS ({{build_oil_production}}),
lease_operators AS ({{build_lease_operators}}),
wells AS ({{build_wells}})
SELECT table_name, column_name, row_count, row_count - null_count AS filled_count
FROM (
    {{parts/missing_values oil_production}}
    UNION ALL {{parts/missing_values lease_operators}}
    UNION ALL {{parts/missing_values wells}}
)
