WITH counts AS (
    SELECT {{parts/filled_rules operator_number}},
           {{parts/filled_rules organization_name}},
           {{parts/not_null_rule p5_status}},
           count_if(length(p5_status) <> 1) AS "p5_status length hard",
           count_if(p5_status NOT IN ('A', 'I', 'D', 'S', 'X', 'H', 'R')) AS "p5_status in_set soft",
           count(*) - count(DISTINCT [operator_number]) AS "key repeats soft"
    FROM p5_organizations
)
{{parts/rule_report}}
