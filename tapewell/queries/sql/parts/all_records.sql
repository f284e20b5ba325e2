SELECT 'production_tape' AS tape, * FROM ({{parts/records production_tape 102}})
UNION ALL SELECT 'p4_tape', * FROM ({{parts/records p4_tape 92}})
UNION ALL SELECT 'p5_tape', * FROM ({{parts/records p5_tape 350}})
UNION ALL SELECT 'wells_tape', * FROM ({{parts/records wells_tape 247}})
