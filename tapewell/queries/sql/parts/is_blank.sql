regexp_full_match($1, '[\pZ\t-\r\x1C-\x1F\x85]*')
