rtrim(rtrim(printf('%.7f', $1 + 0.0), '0'), '.').regexp_replace('^-0$', '0')
