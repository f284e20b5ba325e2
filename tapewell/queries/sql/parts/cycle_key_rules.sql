{{parts/identifier_rules district_code 2}},
{{parts/identifier_rules lease_nbr 6}},
{{parts/filled_rules rpt_cycle_key_yymm}},
count_if(NOT regexp_full_match(rpt_cycle_key_yymm, '[0-9]{4}')) AS "rpt_cycle_key_yymm digits hard",
count_if(copies > 1) AS "key unique hard"
