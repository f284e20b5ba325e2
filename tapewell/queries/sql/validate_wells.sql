WITH counts AS (
    SELECT {{parts/not_null_rule api_number}},
           {{parts/not_null_rule lease_id}},
           count_if(total_depth_ft NOT BETWEEN 1 AND 40000) AS "total_depth_ft in_range hard",
           count_if(orig_compl_year NOT BETWEEN 1900 AND 2026) AS "orig_compl_year in_range hard",
           count_if(copies > 1) AS "key unique hard",
           {{parts/position_rules}}
    FROM (SELECT *, count(*) OVER (PARTITION BY api_number) AS copies FROM ({{build_wells}}))
)
{{parts/rule_report}}
