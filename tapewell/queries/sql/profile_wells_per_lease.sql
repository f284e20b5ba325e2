WITH sizes AS (
    SELECT count(DISTINCT well_nbr) AS wells_on_lease
    FROM wells_completion
    WHERE oil_code = 'O'
    GROUP BY district_code, lease_nbr
)
SELECT wells_on_lease, count(*) AS lease_count, (SELECT count(*) FROM sizes) AS total_leases,
       (SELECT avg(wells_on_lease) FROM sizes) AS mean_wells, (SELECT max(wells_on_lease) FROM sizes) AS max_wells
FROM sizes
GROUP BY wells_on_lease
ORDER BY wells_on_lease
LIMIT 10
