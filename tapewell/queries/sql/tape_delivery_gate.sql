WITH files AS (
    SELECT file_name, sum(octet_length(chunk))::BIGINT AS size_bytes,
           regexp_extract_all(string_agg(hex(chunk), '' ORDER BY ordinal), '(....).{200}', 1) AS keys
    FROM production_files GROUP BY ALL
),
tallied AS (SELECT *, [key NOT SIMILAR TO 'F0F[1-9]|F1F[0-3]|F2F[2-4]' FOR key IN keys] AS is_unknown FROM files)
SELECT file_name, size_bytes, len(keys) AS tallied_records, size_bytes - 102 * len(keys) AS unaccounted_bytes,
       len([flag FOR flag IN is_unknown IF flag]) AS unknown_records,
       102 * (list_position(is_unknown, true)::BIGINT - 1) AS first_unknown_offset,
       CASE WHEN unaccounted_bytes <> 0 THEN 'rejected' WHEN unknown_records > 0 THEN 'suspect' ELSE 'clean' END
           AS verdict,
       if(verdict = 'rejected', 0, tallied_records) AS stored_records
FROM tallied
