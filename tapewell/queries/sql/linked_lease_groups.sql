WITH RECURSIVE memberships AS (
    SELECT DISTINCT api_number, district_code || '-' || lpad(lease_nbr, 6, '0') AS lease_id
    FROM wells_completion
    WHERE oil_code = 'O' AND NOT {{parts/is_blank api_number}}
),
links AS MATERIALIZED (
    SELECT DISTINCT a.lease_id, b.lease_id AS neighbour FROM memberships a JOIN memberships b USING (api_number)
),
reached(lease_id, origin) AS (
    SELECT lease_id, lease_id FROM links
    UNION
    SELECT neighbour, origin FROM reached JOIN links USING (lease_id) WHERE origin < neighbour
)
SELECT lease_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size
FROM (SELECT lease_id, min(origin) AS group_id FROM reached GROUP BY lease_id)
