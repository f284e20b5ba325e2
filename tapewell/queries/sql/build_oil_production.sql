SELECT district_code, lease_nbr, {{parts/cycle_month}} AS report_month,
       oil_production_bbl, casinghead_gas_mcf, casinghead_gas_lift_mcf,
       oil_allowable_cycle_bbls, present_oil_status_bbl,
       corrected_report_flag = 'Y' AS is_corrected_report, filed_by_edi_flag = 'Y' AS is_filed_by_edi, rrc_district_id
FROM production_report
JOIN production_cycle USING (district_code, lease_nbr, rpt_cycle_key_yymm)
LEFT JOIN ({{parts/districts}}) USING (district_code)
