-- The whole records of tape $1, each as hexadecimal digits `h` and as text `t`.
SELECT *, t[1:2] AS seg_key
FROM (
    SELECT ordinal, h, rpad(coalesce(array_to_string([
        chr(('0x' || substr($CODE_POINTS, 3 * ('0x' || byte)::INT + 1, 2))::INT)
        FOR byte IN regexp_extract_all(regexp_replace(h, '(40)+$', ''), '..')
    ], ''), ''), $2, ' ') AS t
    FROM (SELECT ordinal, hex(record) AS h FROM $1 WHERE octet_length(record) = $2)
)
