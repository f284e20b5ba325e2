SELECT (SELECT count(*) FROM wells_new_location) AS location_count, count(*) AS set_count,
       min(latitude) AS min_latitude, max(latitude) AS max_latitude,
       min(longitude) AS min_longitude, max(longitude) AS max_longitude,
       count(*) FILTER ((latitude BETWEEN 25.8 AND 36.6 AND longitude BETWEEN -106.7 AND -93.4) IS NOT TRUE)
           AS outside_count
FROM wells_new_location
WHERE latitude <> 0 OR longitude <> 0
