SELECT *, count(*) AS row_count
FROM (
    SELECT 'posting_year' AS field_name, posting_year AS field_value FROM production_report
    UNION ALL SELECT 'p5_status', p5_status FROM p5_organizations
    UNION ALL SELECT 'plug_flag', plug_flag FROM wells_root
    UNION ALL SELECT 'water_land_code', water_land_code FROM wells_root
    UNION ALL SELECT 'oil_code', oil_code FROM wells_completion
    UNION ALL SELECT 'district_code', district_code FROM wells_completion WHERE oil_code = 'O'
)
GROUP BY ALL
