SELECT unnest(['0.5', '0.9', '0.95', '0.99', '0.999', '0.9999', '1.0']) AS quantile,
       unnest(quantile_cont(depth::DOUBLE, [0.5, 0.9, 0.95, 0.99, 0.999, 0.9999, 1.0])) AS depth_ft,
       count(*) AS value_count
FROM ({{parts/raw_depths}})
