SELECT district_code, lease_nbr, count(*) AS cycle_count,
       min(rpt_cycle_key_yymm) AS first_cycle_key, max(rpt_cycle_key_yymm) AS last_cycle_key,
       sum(coalesce(allowable, 0))::BIGINT AS allowable_bbl
FROM (
    SELECT district_code, lease_nbr, rpt_cycle_key_yymm, max(oil_allowable_cycle_bbls) AS allowable
    FROM production_cycle ANTI JOIN production_report USING (district_code, lease_nbr, rpt_cycle_key_yymm)
    WHERE district_code IS NOT NULL AND lease_nbr IS NOT NULL
    GROUP BY ALL
)
GROUP BY ALL
