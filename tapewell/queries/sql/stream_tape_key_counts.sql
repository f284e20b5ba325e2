SELECT seg_key, count(*) AS record_count, min(ordinal) AS first_ordinal, max(ordinal) AS last_ordinal,
       regexp_full_match(seg_key, '0[1-9]|1[0-9]|2[0-8]') AS is_known
FROM ({{parts/records wells_tape 247}})
GROUP BY seg_key
