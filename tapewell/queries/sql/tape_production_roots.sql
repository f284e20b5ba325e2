SELECT ordinal, t[3] AS oil_code, t[4:5] AS district_code, t[6:11] AS lease_nbr,
       {{parts/packed 11}} AS movable_balance_bbl,
       {{parts/packed 16}} AS beginning_oil_status_bbl,
       {{parts/packed 21}} AS beginning_csghd_status_mcf,
       {{parts/packed 26}} AS oldest_eom_balance_bbl
FROM ({{parts/records production_tape 102}})
WHERE seg_key = '01'
