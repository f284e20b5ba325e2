SELECT report_month, district_code, district_name, sum(oil_production_bbl)::BIGINT AS total_oil_production_bbl
FROM ({{build_oil_production}}) LEFT JOIN ({{parts/districts}}) USING (district_code)
GROUP BY ALL
