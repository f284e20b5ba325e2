WITH named AS (
    SELECT *, if(shape = 'lease_name', {{parts/stripped t[3:34]}}, '') AS name FROM ({{parts/oil_lease_history}})
),
logs AS (
    SELECT district_code, lease_nbr, coalesce(list(name ORDER BY ordinal) FILTER (name <> ''), []) AS log
    FROM named GROUP BY ALL
)
SELECT district_code, lease_nbr, district_code || '-' || lease_nbr AS lease_id,
       log[1] AS original_name, log[-1] AS current_name,
       len([place FOR place IN range(1, len(log)) IF log[place] <> log[place + 1]]) AS rename_count
FROM logs
