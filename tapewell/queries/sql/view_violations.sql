SELECT lease_id, rrc_district_id, district_name, operator_number, organization_name,
       county_code, '48' || county_code AS county_fips, report_month, oil_production_bbl, oil_allowable_cycle_bbls,
       present_oil_status_bbl AS cumulative_overproduction_bbl,
       oil_production_bbl / nullif(oil_allowable_cycle_bbls, 0) AS allowable_utilization_ratio
FROM ({{parts/production_by_lease_id}})
LEFT JOIN ({{parts/districts}}) USING (rrc_district_id)
LEFT JOIN ({{parts/one_operator_per_lease}}) USING (lease_id)
LEFT JOIN ({{lease_county}}) USING (lease_id)
WHERE present_oil_status_bbl > 0
