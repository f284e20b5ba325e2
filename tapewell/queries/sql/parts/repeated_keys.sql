-- One failure for each row of table $1 whose key $2 comes more than once.
SELECT '$1', 'key', 'unique', array_to_string([coalesce(part, '<null>') FOR part IN [$2]], '|')
FROM $1
QUALIFY count(*) OVER (PARTITION BY $2) > 1
