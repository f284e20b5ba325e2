SELECT tape, seg_key, count(*) AS record_count, count(orphan) AS orphan_count,
       min(orphan) AS first_orphan_ordinal, max(orphan) AS last_orphan_ordinal
FROM (SELECT *, if(parent_ordinal IS NULL, ordinal, NULL) AS orphan FROM ({{parts/record_tree}}))
WHERE parent_key IS NOT NULL
GROUP BY ALL
