WITH found AS (
    SELECT field_name, h[2 * start + 19] AS sign_nibble, {{parts/zoned start}} AS number
    FROM (
        SELECT h, unnest(['latitude', 'longitude']) AS field_name, unnest([132, 142]) AS start
        FROM ({{parts/records wells_tape 247}})
        WHERE seg_key = '13'
    )
)
SELECT field_name, sign_nibble, count(*) AS record_count, count(*) - count(number) AS undecodable_count,
       count(*) FILTER (number = 0) AS zero_count, min(number) AS min_value, max(number) AS max_value
FROM found
GROUP BY ALL
