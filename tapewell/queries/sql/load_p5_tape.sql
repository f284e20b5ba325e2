SELECT ordinal, t[3:8] AS operator_number, {{parts/stripped t[9:40]}} AS organization_name, t[42] AS p5_status
FROM ({{parts/records p5_tape 350}})
WHERE seg_key = 'A '
