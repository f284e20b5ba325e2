SELECT ordinal, district_code, lease_nbr, rpt_cycle_key_yymm,
       {{parts/packed 6}} AS daily_oil_prorated_allow,
       {{parts/packed 11}} AS daily_oil_exempt_allow,
       {{parts/packed 16}} AS daily_csh_prorated_allow,
       {{parts/packed 21}} AS daily_csh_exempt_allow,
       {{parts/packed 26}} AS oil_allowable_cycle_bbls,
       {{parts/packed 31}} AS csh_limit_cycle_mcf,
       {{parts/packed 52}} AS oil_ending_balance_bbl,
       {{parts/packed 57}} AS present_oil_status_bbl,
       {{parts/packed 62}} AS present_csghd_status_mcf
FROM ({{parts/production_records}})
WHERE seg_key = '02'
