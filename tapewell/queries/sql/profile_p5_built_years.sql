SELECT built_year, count(*) AS organization_count, count(*) OVER () AS distinct_years,
       min(built_year) OVER () AS earliest_year, max(built_year) OVER () AS latest_year
FROM (SELECT t[243:246] AS built_year FROM ({{parts/records p5_tape 350}}) WHERE seg_key = 'A ')
GROUP BY built_year
