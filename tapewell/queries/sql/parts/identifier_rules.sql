{{parts/filled_rules $1}},
count_if(length($1) <> $2) AS "$1 length hard"
