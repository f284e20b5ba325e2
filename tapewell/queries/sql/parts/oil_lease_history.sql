-- The whole records of the history tape that lie under, or are, the root of an oil lease.
WITH history AS MATERIALIZED (SELECT 'p4_tape' AS tape, * FROM ({{parts/records p4_history_tape 92}}))
SELECT r.*, root.t[4:5] AS district_code, root.t[6:11] AS lease_nbr
FROM ({{parts/minor_layout history}}) r ASOF JOIN (FROM history WHERE seg_key = '01') root ON r.ordinal >= root.ordinal
WHERE root.t[3] = 'O'
