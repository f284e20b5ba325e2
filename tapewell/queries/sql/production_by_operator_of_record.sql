WITH filings AS MATERIALIZED (
    SELECT district_code, lease_nbr, filing_day, ordinal, t[27:32] AS operator_number
    FROM ({{parts/oil_lease_history}})
    WHERE shape = 'filing' AND NOT {{parts/is_blank t[27:32]}}
),
credited AS (
    SELECT *, coalesce((
        SELECT last(operator_number ORDER BY filing_day, ordinal) FROM filings f
        WHERE f.district_code = p.district_code AND f.lease_nbr = p.lease_nbr AND filing_day <= report_month
    ), 'unknown') AS operator_number
    FROM ({{build_oil_production}}) p
    WHERE report_month IS NOT NULL
)
SELECT operator_number, report_month, organization_name, count(DISTINCT (district_code, lease_nbr)) AS lease_count,
       coalesce(sum(oil_production_bbl), 0)::BIGINT AS oil_bbl, coalesce(sum(casinghead_gas_mcf), 0)::BIGINT AS gas_mcf
FROM credited
LEFT JOIN (
    SELECT operator_number, min(organization_name) AS organization_name FROM p5_organizations GROUP BY ALL
) USING (operator_number)
GROUP BY ALL
