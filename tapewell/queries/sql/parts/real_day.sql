-- The day that the eight digits $1 name, from the year $2 on.
CASE WHEN regexp_full_match($1, '[0-9]{8}') AND $1 >= '$2'
     THEN try_cast(concat_ws('-', ($1)[1:4], ($1)[5:6], ($1)[7:8]) AS DATE)
END
