-- The five-byte packed number at byte $1.
CASE WHEN regexp_full_match(substr(h, 2 * $1 + 1, 9), '[0-9]{9}')
     THEN substr(h, 2 * $1 + 1, 9)::BIGINT * if(h[2 * $1 + 10] IN ('B', 'D'), -1, 1)
END
