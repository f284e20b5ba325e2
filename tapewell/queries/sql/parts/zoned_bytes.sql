CASE WHEN abs(round($1 * 1e7)) < 1e10
     THEN regexp_replace(printf('%09d', abs(round($1 * 1e7))::BIGINT // 10), '(.)', 'F\1', 'g')
          || if(round($1 * 1e7) < 0, 'D', 'C') || abs(round($1 * 1e7))::BIGINT % 10
     ELSE repeat('FF', 10)
END
