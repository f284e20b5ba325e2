{{parts/duplicates production_root district_code,lease_nbr}}
UNION ALL {{parts/duplicates production_cycle district_code,lease_nbr,rpt_cycle_key_yymm}}
UNION ALL {{parts/duplicates production_report district_code,lease_nbr,rpt_cycle_key_yymm}}
UNION ALL {{parts/duplicates p4_root oil_gas_code,district_code,lease_nbr}}
UNION ALL {{parts/duplicates p5_organizations operator_number}}
UNION ALL {{parts/duplicates wells_root api_number}}
UNION ALL {{parts/duplicates wells_completion api_number}}
UNION ALL {{parts/duplicates wells_new_location api_number}}
