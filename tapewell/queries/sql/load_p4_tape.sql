SELECT ordinal, t[3] AS oil_gas_code, t[4:5] AS district_code, t[6:11] AS lease_nbr, t[21:26] AS operator_number
FROM ({{parts/records p4_tape 92}})
WHERE seg_key = '01'
