SELECT api_number, district_code, padded AS lease_nbr, district_code || '-' || padded AS lease_id,
       trim(well_nbr, ' ') AS well_nbr, active_inactive_code = 'A' AS is_active,
       coalesce(loc_county, res_cnty_code) AS county_code,
       if(is_set, latitude, NULL) AS latitude, if(is_set, longitude, NULL) AS longitude,
       {{parts/number_within orig_compl_year 1900 2026}} AS orig_compl_year,
       {{parts/number_within total_depth 1 40000}} AS total_depth_ft,
       plug_flag = 'Y' AS is_plugged, water_land_code
FROM wells_root
JOIN (
    SELECT DISTINCT ON (api_number) *, lpad(lease_nbr, 6, '0') AS padded
    FROM wells_completion
    WHERE oil_code = 'O'
    ORDER BY api_number, district_code, lease_nbr, well_nbr, active_inactive_code
) USING (api_number)
LEFT JOIN (
    SELECT DISTINCT ON (api_number) *, latitude <> 0 OR longitude <> 0 AS is_set
    FROM wells_new_location
    ORDER BY api_number, loc_county, latitude NULLS LAST, longitude NULLS LAST
) USING (api_number)
