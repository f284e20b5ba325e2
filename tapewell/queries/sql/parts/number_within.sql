-- The number in the space-padded digits $1, if it lies from $2 to $3.
CASE WHEN regexp_full_match($1, ' *[0-9]+ *') AND try_cast($1 AS BIGINT) BETWEEN $2 AND $3 THEN try_cast($1 AS INT) END
