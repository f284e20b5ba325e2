WITH counts AS (
    SELECT {{parts/not_null_rule district_code}},
           {{parts/not_null_rule lease_nbr}},
           {{parts/not_null_rule report_month}},
           {{parts/volume_rules}},
           count_if(copies > 1) AS "key unique hard",
           count_if(rrc_district_id IS NULL) AS "rrc_district_id not_null soft"
    FROM (
        SELECT *, count(*) OVER (PARTITION BY district_code, lease_nbr, report_month) AS copies
        FROM ({{build_oil_production}})
    )
)
{{parts/rule_report}}
