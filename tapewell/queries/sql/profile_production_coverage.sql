SELECT *
FROM (
    SELECT count(*) AS report_count,
           count(*) FILTER (oil_production_bbl = 0 AND casinghead_gas_mcf = 0) AS zero_volume_count,
           zero_volume_count / nullif(report_count, 0) AS zero_volume_share
    FROM production_report
)
POSITIONAL JOIN (
    SELECT count(DISTINCT rpt_cycle_key_yymm) AS cycle_key_count,
           min(rpt_cycle_key_yymm) AS first_cycle_key, max(rpt_cycle_key_yymm) AS last_cycle_key,
           min({{parts/cycle_month}}) AS first_month, max({{parts/cycle_month}}) AS last_month
    FROM production_cycle
)
