{{parts/not_null_rule $1}},
count_if({{parts/is_blank $1}}) AS "$1 not_blank hard"
