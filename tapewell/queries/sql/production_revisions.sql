SELECT *, later_oil_bbl - earlier_oil_bbl AS oil_change_bbl
FROM ({{parts/monthly_volumes build_oil_production earlier}})
JOIN ({{parts/monthly_volumes refresh_oil_production later}}) USING (district_code, lease_nbr, report_month)
WHERE earlier_oil_bbl IS DISTINCT FROM later_oil_bbl OR earlier_gas_mcf IS DISTINCT FROM later_gas_mcf
