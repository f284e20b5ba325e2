SELECT coalesce(sum(completions), 0)::BIGINT AS oil_completions, count(*) AS oil_wells,
       count(*) FILTER (leases > 1) AS multi_lease_wells, count(*) FILTER (districts > 1) AS multi_district_wells
FROM (
    SELECT count(*) AS completions, count(DISTINCT [district_code, lease_nbr]) AS leases,
           count(DISTINCT district_code) AS districts
    FROM wells_completion
    WHERE oil_code = 'O' AND api_number IS NOT NULL
    GROUP BY api_number
)
