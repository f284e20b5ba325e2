WITH counts AS (
    SELECT {{parts/identifier_rules district_code 2}},
           {{parts/identifier_rules lease_nbr 6}},
           {{parts/not_null_rule oil_code}},
           {{parts/not_null_rule movable_balance_bbl}},
           {{parts/not_null_rule beginning_oil_status_bbl}},
           {{parts/not_null_rule beginning_csghd_status_mcf}},
           {{parts/not_null_rule oldest_eom_balance_bbl}},
           count_if(copies > 1) AS "key unique hard",
           count_if(oil_code <> 'O') AS "oil_code in_set soft"
    FROM (SELECT *, count(*) OVER (PARTITION BY district_code, lease_nbr) AS copies FROM production_root)
)
{{parts/rule_report}}
