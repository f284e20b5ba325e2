SELECT api_number, lease_id, district_code, district_name, operator_number, organization_name, well_nbr,
       county_code, '48' || county_code AS county_fips, latitude, longitude,
       {{parts/plain_decimal latitude}} || ',' || {{parts/plain_decimal longitude}} AS lat_long,
       orig_compl_year, total_depth_ft, is_active, is_plugged, water_land_code
FROM ({{build_wells}})
LEFT JOIN ({{parts/districts}}) USING (district_code)
LEFT JOIN ({{parts/one_operator_per_lease}}) USING (lease_id)
