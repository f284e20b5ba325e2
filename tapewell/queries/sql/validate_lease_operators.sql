WITH counts AS (
    SELECT {{parts/not_null_rule district_code}},
           {{parts/not_null_rule lease_nbr}},
           {{parts/not_null_rule lease_id}},
           {{parts/not_null_rule operator_number}},
           count_if(copies > 1) AS "key unique hard",
           if(10 * count_if(organization_name IS NULL) >= count(*), count_if(organization_name IS NULL), 0)
               AS "organization_name null_rate soft"
    FROM (SELECT *, count(*) OVER (PARTITION BY district_code, lease_nbr) AS copies FROM ({{build_lease_operators}}))
)
{{parts/rule_report}}
