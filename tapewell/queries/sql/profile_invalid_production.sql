WITH flags(rule_name, n_flagged, n_rows) AS (
    SELECT 'oil_code', count_if(oil_code <> 'O'), count(*) FROM production_root
    UNION ALL
    SELECT 'district_code', count_if(district_code NOT SIMILAR TO '0[1-9]|1[0-4]'), count(*) FROM production_root
    UNION ALL
    SELECT 'corrected_report_flag', count_if(corrected_report_flag NOT IN ('N', 'Y')), count(*) FROM production_report
    UNION ALL
    SELECT 'filed_by_edi_flag', count_if(filed_by_edi_flag NOT IN ('N', 'Y', ' ')), count(*) FROM production_report
    UNION ALL
    SELECT 'posting_month', count_if({{parts/number_within posting_month 1 12}} IS NULL), count(*)
    FROM production_report
    UNION ALL
    SELECT 'negative_oil', count_if(oil_production_bbl < 0), count(*) FROM production_report
    UNION ALL
    SELECT 'negative_gas', count_if(casinghead_gas_mcf < 0), count(*) FROM production_report
)
{{parts/flag_report}}
