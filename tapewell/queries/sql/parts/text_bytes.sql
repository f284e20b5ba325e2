-- The text $1 as $2 bytes in hexadecimal.
array_to_string([
    printf('%02X', strpos($CODE_POINTS, printf('%02X', unicode(if(unicode(c) > 255, '?', c)))) // 3)
    FOR c IN string_split(rpad($1, $2, ' '), '')
], '')
