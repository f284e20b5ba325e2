WITH flags(rule_name, n_flagged, n_rows) AS (
    SELECT 'p4_oil_gas_code', count_if(oil_gas_code NOT IN ('O', 'G')), count(*) FROM p4_root
    UNION ALL
    SELECT 'p4_district_code', count_if(district_code NOT SIMILAR TO '0[1-9]|1[0-4]'), count(*) FROM p4_root
    UNION ALL
    SELECT 'p4_operator_number', count_if(operator_number NOT SIMILAR TO '[0-9]{6}'), count(*) FROM p4_root
    UNION ALL
    SELECT 'p4_unassigned', count_if(operator_number = '000000'), count(*) FROM p4_root
    UNION ALL
    SELECT 'p5_operator_number', count_if(operator_number NOT SIMILAR TO '[0-9]{6}'), count(*) FROM p5_organizations
    UNION ALL
    SELECT 'p5_status', count_if(p5_status NOT IN ('A', 'I', 'D', 'S')), count(*) FROM p5_organizations
    UNION ALL
    SELECT 'p5_blank_name', count_if({{parts/is_blank organization_name}}), count(*) FROM p5_organizations
)
{{parts/flag_report}}
