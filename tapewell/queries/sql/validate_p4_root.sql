WITH counts AS (
    SELECT {{parts/identifier_rules district_code 2}},
           {{parts/identifier_rules lease_nbr 6}},
           {{parts/not_null_rule oil_gas_code}},
           {{parts/not_null_rule operator_number}},
           count_if(oil_gas_code NOT IN ('O', 'G')) AS "oil_gas_code in_set hard",
           count_if({{parts/is_blank operator_number}}) AS "operator_number not_blank soft",
           count(*) - count(DISTINCT [oil_gas_code, district_code, lease_nbr]) AS "key repeats soft"
    FROM p4_root
)
{{parts/rule_report}}
