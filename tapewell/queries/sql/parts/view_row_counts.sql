SELECT 'oil_production_violations_view' AS view_name, 'oil_production' AS source_table, count(*) AS row_count
FROM ({{view_violations}})
UNION ALL
SELECT 'total_oil_production_by_lease_id_view', 'oil_production', count(*) FROM ({{view_total_by_lease}})
UNION ALL
SELECT 'total_oil_production_by_month_and_district_code_view', 'oil_production', count(*)
FROM ({{view_total_by_month_district}})
UNION ALL
SELECT 'wells_view', 'wells', count(*) FROM ({{view_wells}})
