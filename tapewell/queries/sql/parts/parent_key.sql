-- The key of the segment that the key $1 hangs under on its `tape`.
CASE tape
    WHEN 'production_tape' THEN CASE
        WHEN $1 IN ('02', '22') THEN '01'
        WHEN $1 SIMILAR TO '0[3-8]|13' THEN '02'
        WHEN $1 SIMILAR TO '09|1[0-2]' THEN '08'
        WHEN $1 IN ('23', '24') THEN '22'
    END
    WHEN 'p4_tape' THEN CASE
        WHEN $1 = '03' THEN '02'
        WHEN $1 = '08' THEN '07'
        WHEN $1 = '10' THEN '09'
        WHEN $1 IN ('12', '13') THEN '11'
        WHEN $1 = '14' THEN '13'
        WHEN $1 IN ('16', '17') THEN '15'
        WHEN $1 = '18' THEN '17'
        WHEN $1 IN ('21', '22', '23') THEN '20'
        WHEN $1 = '28' THEN '27'
        WHEN $1 SIMILAR TO '0[2-9]|[12][0-9]|30' THEN '01'
    END
    WHEN 'p5_tape' THEN CASE
        WHEN $1 SIMILAR TO '[FKPRU] ' THEN 'A '
        WHEN $1 = 'H ' THEN 'F '
        WHEN $1 = 'J ' THEN 'H '
    END
    ELSE CASE WHEN $1 SIMILAR TO '0[2-9]|1[0-9]|2[0-8]' THEN '01' END
END
