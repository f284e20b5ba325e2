SELECT ordinal, t[3:8] AS operator_number, {{parts/stripped t[9:40]}} AS organization_name, t[45] AS organization_code,
       {{parts/stripped t[133:145]}} AS mail_city, t[146:147] AS mail_state, t[148:152] AS mail_zip,
       {{parts/real_day t[243:250] 1800}} AS date_built,
       {{parts/real_day t[251:258] 1800}} AS date_inactive
FROM ({{parts/records p5_tape 350}})
WHERE seg_key = 'A '
