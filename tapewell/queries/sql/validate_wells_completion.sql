WITH counts AS (
    SELECT {{parts/identifier_rules api_number 8}},
           {{parts/identifier_rules district_code 2}},
           {{parts/identifier_rules lease_nbr 5}},
           {{parts/not_null_rule oil_code}},
           count_if(oil_code NOT IN ('O', 'G')) AS "oil_code in_set soft"
    FROM wells_completion
)
{{parts/rule_report}}
