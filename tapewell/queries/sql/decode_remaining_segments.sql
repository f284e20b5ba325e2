WITH tree AS ({{parts/record_tree}}),
months AS (SELECT 'production_tape' AS tape, ordinal, rpt_cycle_key_yymm FROM ({{stamp_production_records}}))
SELECT tape, ordinal, seg_key, segment_name, if(seg_key = '1T', NULL, root_ordinal) AS root_ordinal, parent_ordinal,
       if(tape = 'p4_tape', root_text[3], NULL) AS oil_gas_code,
       if(tape IN ('production_tape', 'p4_tape'), root_text[4:5], NULL) AS district_code,
       if(tape IN ('production_tape', 'p4_tape'), root_text[6:11], NULL) AS lease_nbr,
       rpt_cycle_key_yymm,
       CASE WHEN tape = 'p5_tape' AND seg_key <> '1T' THEN root_text[3:8] WHEN shape = 'filing' THEN t[27:32] END
           AS operator_number,
       if(tape = 'wells_tape', root_text[3:10], NULL) AS api_number,
       layout, fits_layout,
       if(fits_layout, NULL, regexp_replace(h[5:], '(40)+$', '')) AS remainder_hex,
       CASE shape WHEN 'amount' THEN t[3:4] WHEN 'filing' THEN {{parts/stripped t[3:18]}} END AS code,
       if(shape = 'amount', {{parts/packed 4}}, NULL) AS amount,
       if(shape = 'remark', {{parts/stripped t[3:]}}, NULL) AS remark,
       if(shape = 'filing', filing_day, NULL) AS effective_date,
       if(shape IN ('officer', 'lease_name'), {{parts/stripped t[3:34]}}, NULL) AS name,
       if(shape = 'officer', {{parts/stripped t[35:66]}}, NULL) AS title
FROM ({{parts/minor_layout tree}}) LEFT JOIN months USING (tape, ordinal)
JOIN (VALUES $SEGMENT_NAMES) segment_names(tape, seg_key, segment_name) USING (tape, seg_key)
WHERE layout IS NOT NULL
