SELECT count(*) AS lease_count, count(*) FILTER (county_count > 1) AS multi_county_leases,
       multi_county_leases / nullif(lease_count, 0) AS share
FROM ({{lease_county}})
