SELECT t[19:22] AS effective_year, count(*) AS filing_count
FROM ({{parts/records p4_tape 92}})
WHERE seg_key = '02'
GROUP BY ALL
