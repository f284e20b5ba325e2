SELECT root_ordinal, api_number, count(*) FILTER (seg_key <> '01') AS child_count,
       count(*) FILTER (seg_key = '02') AS completion_count, count(*) FILTER (seg_key = '13') AS location_count,
       count(*) FILTER (regexp_full_match(seg_key, '1[4-9]')) AS plugging_count
FROM ({{parts/well_records}})
WHERE root_ordinal IS NOT NULL
GROUP BY ALL
