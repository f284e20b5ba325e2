count_if(latitude NOT BETWEEN 25.86 AND 36.50) AS "latitude in_range soft",
count_if(longitude NOT BETWEEN -106.54 AND -93.53) AS "longitude in_range soft"
