WITH points AS (
    SELECT district_code, lease_nbr, report_month, date_diff('month', DATE '2000-01-01', report_month) AS x,
           ln(max(oil_production_bbl)) AS y
    FROM ({{build_oil_production}})
    WHERE report_month IS NOT NULL AND oil_production_bbl > 0
    GROUP BY district_code, lease_nbr, report_month
)
SELECT district_code, lease_nbr, count(*) AS month_count, max(report_month) AS last_month,
       exp(regr_slope(y, x)) AS monthly_factor,
       exp(regr_intercept(y, x) + regr_slope(y, x) * (max(x) + 1)) AS forecast_bbl
FROM points
GROUP BY district_code, lease_nbr
HAVING count(*) >= 6
