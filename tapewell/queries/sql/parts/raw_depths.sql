SELECT total_depth::BIGINT AS depth FROM wells_root WHERE regexp_full_match(total_depth, ' *[0-9]{1,9} *')
