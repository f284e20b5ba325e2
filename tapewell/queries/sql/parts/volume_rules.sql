{{parts/not_null_rule oil_production_bbl}},
{{parts/not_null_rule casinghead_gas_mcf}},
count_if(oil_production_bbl < 0) AS "oil_production_bbl non_negative soft",
count_if(casinghead_gas_mcf < 0) AS "casinghead_gas_mcf non_negative soft"
