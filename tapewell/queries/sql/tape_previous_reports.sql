SELECT ordinal, district_code, lease_nbr, rpt_cycle_key_yymm,
       t[3:6] AS prev_posting_year, t[7:8] AS prev_posting_month, t[9:10] AS prev_posting_day,
       t[11:13] AS prev_batch_number, t[14:17] AS prev_item_number,
       t[18] AS prev_changed_flag, t[19] AS prev_filed_by_edi_flag
FROM ({{parts/production_records}})
WHERE seg_key = '07'
