SELECT ordinal, seg_key, root_ordinal, parent_ordinal,
       root_text[3] AS oil_gas_code, root_text[4:5] AS district_code, root_text[6:11] AS lease_nbr
FROM ({{parts/record_tree}})
WHERE tape = 'p4_tape'
