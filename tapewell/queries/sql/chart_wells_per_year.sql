SELECT orig_compl_year, count(*) AS well_count, orig_compl_year // 10 * 10 AS decade,
       (sum(count(*)) OVER (PARTITION BY orig_compl_year // 10))::BIGINT AS decade_well_count
FROM ({{build_wells}})
WHERE orig_compl_year IS NOT NULL
GROUP BY orig_compl_year
