WITH counts AS (
    SELECT {{parts/cycle_key_rules}}
    FROM (
        SELECT *, count(*) OVER (PARTITION BY district_code, lease_nbr, rpt_cycle_key_yymm) AS copies
        FROM production_cycle
    )
)
{{parts/rule_report}}
