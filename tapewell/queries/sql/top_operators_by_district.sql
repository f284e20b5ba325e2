WITH leases AS (
    SELECT *, sum(total_oil_production_bbl) OVER (PARTITION BY district_code) AS district_oil
    FROM ({{view_total_by_lease}})
),
operators AS (
    SELECT district_code, district_oil, operator_number, min(organization_name) AS organization_name,
           count(*) AS lease_count, sum(coalesce(total_oil_production_bbl, 0))::BIGINT AS total_oil_bbl
    FROM leases
    WHERE operator_number IS NOT NULL
    GROUP BY ALL
)
SELECT district_code,
       (row_number() OVER (PARTITION BY district_code ORDER BY total_oil_bbl DESC, operator_number))::INT
           AS operator_rank,
       operator_number, organization_name, lease_count, total_oil_bbl,
       total_oil_bbl / nullif(district_oil, 0) AS district_share
FROM operators
QUALIFY operator_rank <= 10
