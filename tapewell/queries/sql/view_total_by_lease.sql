SELECT lease_id, district_code, district_name, operator_number, organization_name,
       county_code, '48' || county_code AS county_fips, sum(oil_production_bbl)::BIGINT AS total_oil_production_bbl
FROM ({{parts/production_by_lease_id}})
LEFT JOIN ({{parts/districts}}) USING (district_code)
LEFT JOIN ({{parts/one_operator_per_lease}}) USING (lease_id)
LEFT JOIN ({{lease_county}}) USING (lease_id)
GROUP BY ALL
