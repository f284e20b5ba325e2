SELECT ordinal, api_number, t[3] AS oil_code, t[4:5] AS district_code, t[6:10] AS lease_nbr, t[11:16] AS well_nbr,
       t[46] AS active_inactive_code
FROM ({{parts/well_records}})
WHERE seg_key = '02'
