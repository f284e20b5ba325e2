WITH counts AS (
    SELECT {{parts/identifier_rules api_number 8}},
           {{parts/not_null_rule field_district}},
           {{parts/not_null_rule orig_compl_year}},
           {{parts/not_null_rule total_depth}},
           count_if(NOT regexp_full_match(orig_compl_year, '[0-9]{4}')) AS "orig_compl_year digits hard",
           count_if(NOT regexp_full_match({{parts/stripped total_depth}}, '[0-9]+')) AS "total_depth digits hard",
           count_if(copies > 1) AS "key unique hard",
           count_if({{parts/is_blank field_district}}) AS "field_district not_blank soft"
    FROM (SELECT *, count(*) OVER (PARTITION BY api_number) AS copies FROM wells_root)
)
{{parts/rule_report}}
