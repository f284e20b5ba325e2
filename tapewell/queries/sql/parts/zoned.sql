-- The ten-byte zoned number at byte $1.
try_cast(regexp_extract(array_to_string([h[2 * ($1 + i)] FOR i IN range(1, 11)], ''), '[0-9]{10}') AS BIGINT)
    * if(h[2 * $1 + 19] = 'D', -1, 1) / 1e7
