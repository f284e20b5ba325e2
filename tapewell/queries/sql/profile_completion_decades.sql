SELECT year // 10 * 10 AS decade, count(*) AS well_count, min(year) AS first_year, max(year) AS last_year,
       count(*) / (SELECT count(*) FROM wells_root) AS share
FROM (
    SELECT orig_compl_year::INT AS year
    FROM wells_root
    WHERE orig_compl_year <> '0000' AND regexp_full_match(orig_compl_year, ' *[0-9]{1,4} *')
)
GROUP BY decade
