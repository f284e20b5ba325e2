SELECT lease_id, min(county_code) AS county_code, count(*) AS well_count,
       count(DISTINCT county_code) AS county_count, county_count > 1 AS is_multi_county
FROM (FROM ({{build_wells}}) WHERE county_code IS NOT NULL)
GROUP BY lease_id
