CASE WHEN regexp_full_match(rpt_cycle_key_yymm, '[0-9]{2}(0[1-9]|1[0-2])')
     THEN strptime('20' || rpt_cycle_key_yymm, '%Y%m')::DATE
END
