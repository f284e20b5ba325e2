-- The volumes of statement $1 by lease and month, named for the side $2.
SELECT district_code, lease_nbr, report_month,
       sum(oil_production_bbl)::BIGINT AS $2_oil_bbl, sum(casinghead_gas_mcf)::BIGINT AS $2_gas_mcf
FROM ({{$1}})
GROUP BY ALL
