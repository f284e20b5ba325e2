SELECT wells_on_lease, count(*) AS lease_count
FROM (SELECT count(DISTINCT api_number) AS wells_on_lease FROM ({{build_wells}}) GROUP BY lease_id)
GROUP BY ALL
