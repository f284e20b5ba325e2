SELECT count(*) AS oil_completions, count(known.lease_nbr) AS matched_completions,
       matched_completions / nullif(oil_completions, 0) AS match_rate
FROM wells_completion c
LEFT JOIN (SELECT DISTINCT district_code, lease_nbr FROM p4_root WHERE oil_gas_code = 'O') known
    ON c.district_code = known.district_code AND lpad(c.lease_nbr, 6, '0') = known.lease_nbr
WHERE oil_code = 'O'
