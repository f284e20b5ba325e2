-- Repeats in table $1, whose key is $2.
SELECT '$1' AS table_name, count(*) AS row_count,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT $2 FROM $1)) AS repeated_keys,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM $1)) AS repeated_rows
FROM $1
