SELECT ordinal, t[3:10] AS api_number, t[15:16] AS field_district, t[17:19] AS res_cnty_code,
       t[21:24] AS orig_compl_year, t[25:26] AS orig_compl_month, t[27:28] AS orig_compl_day,
       t[29:33] AS total_depth, t[91] AS plug_flag, t[132] AS water_land_code
FROM ({{parts/records wells_tape 247}})
WHERE seg_key = '01'
