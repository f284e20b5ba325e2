SELECT district_code, county_code, district_name, '48' || county_code AS county_fips, count(*) AS well_count
FROM ({{build_wells}}) LEFT JOIN ({{parts/districts}}) USING (district_code)
GROUP BY ALL
