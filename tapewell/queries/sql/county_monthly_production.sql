WITH totals AS (
    SELECT coalesce('48' || county_code, 'unknown') AS county_fips, report_month,
           count(DISTINCT lease_id) AS lease_count,
           sum(coalesce(oil_production_bbl, 0))::BIGINT AS oil_bbl,
           sum(coalesce(casinghead_gas_mcf, 0))::BIGINT AS gas_mcf
    FROM ({{parts/production_by_lease_id}}) LEFT JOIN ({{lease_county}}) USING (lease_id)
    WHERE report_month IS NOT NULL
    GROUP BY ALL
)
SELECT totals.*, totals.oil_bbl - previous.oil_bbl AS oil_change_bbl
FROM totals
LEFT JOIN totals previous
    ON totals.county_fips = previous.county_fips AND totals.report_month = previous.report_month + INTERVAL 1 MONTH
