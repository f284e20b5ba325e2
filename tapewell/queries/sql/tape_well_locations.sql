SELECT ordinal, api_number, t[3:5] AS loc_county, {{parts/zoned 132}} AS latitude, 0 - {{parts/zoned 142}} AS longitude
FROM ({{parts/well_records}})
WHERE seg_key = '13'
