SELECT ordinal, district_code, lease_nbr, rpt_cycle_key_yymm, t[3] AS corrected_report_flag,
       {{parts/packed 6}} AS oil_production_bbl,
       {{parts/packed 11}} AS casinghead_gas_mcf,
       {{parts/packed 16}} AS casinghead_gas_lift_mcf,
       t[22:24] AS batch_number, t[25:28] AS item_number,
       t[29:32] AS posting_year, t[33:34] AS posting_month, t[35:36] AS posting_day, t[37] AS filed_by_edi_flag
FROM ({{parts/production_records}})
WHERE seg_key = '03'
