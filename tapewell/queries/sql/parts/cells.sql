-- Every value of table $1 as text, null included.
SELECT '$1' AS table_name, column_name, cell[1] AS text
FROM (UNPIVOT (SELECT [COLUMNS(*)::VARCHAR] FROM $1) ON COLUMNS(*) INTO NAME column_name VALUE cell)
