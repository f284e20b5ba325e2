WITH cycles AS (FROM production_cycle SEMI JOIN production_root USING (district_code, lease_nbr)),
records AS (
    SELECT district_code, lease_nbr, NULL AS cycle_key,
           'F0F1' || {{parts/text_bytes oil_code 1}} || {{parts/text_bytes district_code 2}}
           || {{parts/text_bytes lease_nbr 6}}
           || {{parts/packed_bytes movable_balance_bbl}} || {{parts/packed_bytes beginning_oil_status_bbl}}
           || {{parts/packed_bytes beginning_csghd_status_mcf}} || {{parts/packed_bytes oldest_eom_balance_bbl}} AS h
    FROM production_root
    UNION ALL
    SELECT district_code, lease_nbr, rpt_cycle_key_yymm,
           'F0F2' || {{parts/text_bytes rpt_cycle_key_yymm 4}}
           || {{parts/packed_bytes daily_oil_prorated_allow}} || {{parts/packed_bytes daily_oil_exempt_allow}}
           || {{parts/packed_bytes daily_csh_prorated_allow}} || {{parts/packed_bytes daily_csh_exempt_allow}}
           || {{parts/packed_bytes oil_allowable_cycle_bbls}} || {{parts/packed_bytes csh_limit_cycle_mcf}}
           || repeat('40', 16) || {{parts/packed_bytes oil_ending_balance_bbl}}
           || {{parts/packed_bytes present_oil_status_bbl}} || {{parts/packed_bytes present_csghd_status_mcf}}
    FROM cycles
    UNION ALL
    SELECT district_code, lease_nbr, rpt_cycle_key_yymm,
           'F0F3' || {{parts/text_bytes corrected_report_flag 1}} || repeat('40', 3)
           || {{parts/packed_bytes oil_production_bbl}} || {{parts/packed_bytes casinghead_gas_mcf}}
           || {{parts/packed_bytes casinghead_gas_lift_mcf}}
           || {{parts/text_bytes batch_number 3}} || {{parts/text_bytes item_number 4}}
           || {{parts/text_bytes posting_year 4}} || {{parts/text_bytes posting_month 2}}
           || {{parts/text_bytes posting_day 2}} || {{parts/text_bytes filed_by_edi_flag 1}}
    FROM production_report SEMI JOIN cycles USING (district_code, lease_nbr, rpt_cycle_key_yymm)
)
SELECT row_number() OVER (ORDER BY district_code, lease_nbr, cycle_key NULLS FIRST, h) - 1 AS record_index,
       rpad(h, 2 * 102, '40') AS record_hex
FROM records
