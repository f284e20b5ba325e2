SELECT rule_name, coalesce(n_flagged, 0)::BIGINT AS n_flagged, n_rows,
       coalesce(n_flagged, 0) / nullif(n_rows, 0) AS share
FROM flags
