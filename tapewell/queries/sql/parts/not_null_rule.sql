count_if($1 IS NULL) AS "$1 not_null hard"
