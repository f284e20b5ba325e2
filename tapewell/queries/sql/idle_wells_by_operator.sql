WITH production AS ({{parts/production_by_lease_id}}),
producing AS (
    SELECT lease_id
    FROM production
    WHERE oil_production_bbl > 0 AND report_month > (SELECT max(report_month) FROM production) - INTERVAL 12 MONTH
),
unplugged AS (
    SELECT *, lease_id NOT IN (FROM producing) AS is_idle
    FROM ({{view_wells}})
    WHERE NOT is_plugged AND operator_number IS NOT NULL
)
SELECT operator_number, min(organization_name) AS organization_name, count(DISTINCT api_number) AS unplugged_wells,
       count(DISTINCT api_number) FILTER (is_idle) AS idle_wells,
       count(DISTINCT lease_id) FILTER (is_idle) AS idle_leases
FROM unplugged
GROUP BY ALL
