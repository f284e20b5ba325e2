-- Every whole production record with the lease and cycle open at its position.
WITH records AS MATERIALIZED ({{parts/records production_tape 102}})
SELECT r.*, lease.t[4:5] AS district_code, lease.t[6:11] AS lease_nbr,
       CASE WHEN lease.ordinal IS NULL OR cycle.ordinal > lease.ordinal THEN cycle.t[3:6] END AS rpt_cycle_key_yymm
FROM records r
ASOF LEFT JOIN (FROM records WHERE seg_key = '01') lease ON r.ordinal >= lease.ordinal
ASOF LEFT JOIN (FROM records WHERE seg_key = '02') cycle ON r.ordinal >= cycle.ordinal
