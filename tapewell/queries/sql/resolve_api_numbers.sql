-- Chains are walked backwards from their ends; what is never reached lies on or leads into a loop.
WITH RECURSIVE bores AS MATERIALIZED (
    SELECT t[3:10] AS api_number, arg_max(t[57:64], ordinal) AS successor
    FROM ({{parts/records wells_tape 247}})
    WHERE seg_key = '01'
    GROUP BY ALL
),
pointers AS (FROM bores WHERE successor NOT IN ('00000000', '        ', api_number)),
reached AS (
    SELECT api_number, successor AS final_api_number, 1::BIGINT AS hops
    FROM pointers
    WHERE successor NOT IN (SELECT api_number FROM pointers)
    UNION ALL
    SELECT pointers.api_number, final_api_number, hops + 1
    FROM pointers JOIN reached ON successor = reached.api_number
)
SELECT api_number,
       CASE WHEN hops IS NULL THEN 'loop'
            WHEN final_api_number IN (SELECT api_number FROM bores) THEN 'resolved'
            ELSE 'missing'
       END AS outcome,
       final_api_number, hops
FROM pointers LEFT JOIN reached USING (api_number)
