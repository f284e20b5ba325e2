SELECT district_code, rrc_district_id, district_name, count(lease_nbr) AS root_count
FROM ({{parts/districts}}) LEFT JOIN production_root USING (district_code)
GROUP BY ALL
