-- Nulls and blanks in each column of table $1.
SELECT '$1' AS table_name, column_name, n[1] AS row_count, n[1] - n[2] AS null_count, n[3] AS blank_count
FROM (
    UNPIVOT (
        SELECT [count(*), count(COLUMNS(*)), count(nullif({{parts/is_blank COLUMNS(*)::VARCHAR}}, false))] FROM $1
    ) ON COLUMNS(*) INTO NAME column_name VALUE n
)
