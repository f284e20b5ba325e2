-- The records $1 with the `layout` of their minor segment, if any, and whether they fit it.
SELECT *, tape || ':' || seg_key AS segment,
       regexp_full_match(t[3:4], '[0-9]{2}') AND {{parts/packed 4}} IS NOT NULL AND regexp_full_match(t[10:], ' *')
           AS is_amount,
       CASE
           WHEN segment SIMILAR TO 'production_tape:0[1237]|p4_tape:01|p5_tape:A |wells_tape:(01|02|13)' THEN NULL
           WHEN segment SIMILAR TO 'production_tape:2[2-4]|p4_tape:(04|08|10|23)|p5_tape:P ' THEN 'remark'
           WHEN segment SIMILAR TO 'wells_tape:(04|15|24|28)' OR segment = 'p5_tape:1T' AND NOT is_amount THEN 'remark'
           WHEN segment = 'p4_tape:02' THEN 'filing'
           WHEN segment = 'p4_tape:07' AND NOT is_amount THEN 'lease_name'
           WHEN segment = 'p5_tape:K ' THEN 'officer'
           ELSE 'amount'
       END AS layout,
       {{parts/real_day t[19:26] 1800}} AS filing_day,
       CASE layout
           WHEN 'amount' THEN is_amount
           WHEN 'officer' THEN regexp_full_match(t[67:], ' *')
           WHEN 'lease_name' THEN regexp_full_match(t[35:], ' *')
           WHEN 'filing' THEN regexp_full_match(t[33:], ' *') AND (t[19:26] = '00000000' OR filing_day IS NOT NULL)
           ELSE true
       END AS fits_layout,
       if(fits_layout, layout, NULL) AS shape
FROM $1
