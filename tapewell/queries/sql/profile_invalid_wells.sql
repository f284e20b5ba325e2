WITH flags(rule_name, n_flagged, n_rows) AS (
    SELECT 'unset_field_district', count_if(field_district = '00'), count(*) FROM wells_root
    UNION ALL
    SELECT 'unset_year', count_if(orig_compl_year = '0000'), count(*) FROM wells_root
    UNION ALL
    SELECT 'plug_flag', count_if(plug_flag NOT IN ('Y', 'N')), count(*) FROM wells_root
    UNION ALL
    SELECT 'water_land_code', count_if(water_land_code NOT IN ('I', 'B', 'O', 'L')), count(*) FROM wells_root
    UNION ALL
    SELECT 'too_deep', (SELECT count_if(depth > 40000) FROM ({{parts/raw_depths}})), count(*) FROM wells_root
    UNION ALL
    SELECT 'unset_coordinates', count_if(latitude = 0 AND longitude = 0), count(*) FROM wells_new_location
    UNION ALL
    SELECT 'unset_oil_district', count_if(district_code = '00'), count(*) FROM wells_completion WHERE oil_code = 'O'
)
{{parts/flag_report}}
