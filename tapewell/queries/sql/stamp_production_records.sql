SELECT ordinal, seg_key, district_code, lease_nbr,
       CASE WHEN seg_key NOT IN ('01', '22', '23', '24') THEN rpt_cycle_key_yymm END AS rpt_cycle_key_yymm
FROM ({{parts/production_records}})
