if(abs($1) <= 999999999, printf('%09d', abs($1)) || if($1 < 0, 'D', 'C'), repeat('FF', 5))
