WITH records AS (
    SELECT api_number,
           'F0F1' || {{parts/text_bytes api_number 8}} || repeat('40', 4) || {{parts/text_bytes field_district 2}}
           || {{parts/text_bytes res_cnty_code 3}} || '40' || {{parts/text_bytes orig_compl_year 4}}
           || {{parts/text_bytes orig_compl_month 2}} || {{parts/text_bytes orig_compl_day 2}}
           || {{parts/text_bytes total_depth 5}} || repeat('40', 57) || {{parts/text_bytes plug_flag 1}}
           || repeat('40', 40) || {{parts/text_bytes water_land_code 1}} AS h
    FROM wells_root
    UNION ALL
    SELECT api_number,
           'F0F2' || {{parts/text_bytes oil_code 1}} || {{parts/text_bytes district_code 2}}
           || {{parts/text_bytes lease_nbr 5}} || {{parts/text_bytes well_nbr 6}}
           || repeat('40', 29) || {{parts/text_bytes active_inactive_code 1}}
    FROM wells_completion SEMI JOIN wells_root USING (api_number)
    UNION ALL
    SELECT api_number,
           'F1F3' || {{parts/text_bytes loc_county 3}} || repeat('40', 127)
           || {{parts/zoned_bytes latitude}} || {{parts/zoned_bytes -longitude}}
    FROM wells_new_location SEMI JOIN wells_root USING (api_number)
)
SELECT row_number() OVER (ORDER BY api_number, h) - 1 AS record_index, rpad(h, 2 * 247, '40') AS record_hex
FROM records
