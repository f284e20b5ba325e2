SELECT total_depth_ft // 1000 * 1000 AS depth_from_ft, count(*) AS well_count
FROM ({{build_wells}})
WHERE total_depth_ft IS NOT NULL
GROUP BY ALL
