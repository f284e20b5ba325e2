SELECT is_active, is_plugged, count(*) AS well_count, count(*) / sum(count(*)) OVER () AS share
FROM ({{build_wells}})
GROUP BY is_active, is_plugged
