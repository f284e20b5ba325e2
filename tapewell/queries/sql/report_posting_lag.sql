WITH reports AS (
    SELECT *, {{parts/cycle_month}} AS report_month,
           CASE WHEN (length(posting_year), length(posting_month), length(posting_day)) = (4, 2, 2)
                THEN posting_year || posting_month || posting_day
           END AS posted,
           {{parts/real_day posted 1900}} - last_day(report_month) AS lag_days
    FROM production_report
)
SELECT report_month, count(*) AS report_count, count(*) FILTER (corrected_report_flag = 'Y') AS corrected_count,
       count(*) FILTER (filed_by_edi_flag = 'Y') AS edi_count, count(lag_days) AS dated_count,
       avg(lag_days) AS mean_lag_days, max(lag_days)::INT AS max_lag_days
FROM reports
WHERE report_month IS NOT NULL
GROUP BY ALL
