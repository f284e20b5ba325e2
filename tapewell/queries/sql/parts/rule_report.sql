-- One row for each column of `counts`, which are named "<column> <rule> <severity>".
SELECT split_part(rule, ' ', 1) AS column_name, split_part(rule, ' ', 2) AS rule_name,
       split_part(rule, ' ', 3) AS severity, n_failed, n_failed = 0 AS passed
FROM (UNPIVOT (SELECT coalesce(COLUMNS(*), 0)::BIGINT FROM counts) ON COLUMNS(*) INTO NAME rule VALUE n_failed)
