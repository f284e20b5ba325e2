WITH later AS (FROM ({{refresh_oil_production}}) WHERE report_month IS NOT NULL)
SELECT *, 'later' AS origin FROM later
UNION ALL
SELECT *, 'earlier'
FROM ({{build_oil_production}}) ANTI JOIN later USING (district_code, lease_nbr, report_month)
WHERE report_month IS NOT NULL
