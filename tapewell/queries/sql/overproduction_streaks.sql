WITH months AS (
    SELECT lease_id, operator_number, organization_name, report_month, max(cumulative_overproduction_bbl) AS peak
    FROM ({{view_violations}})
    WHERE report_month IS NOT NULL
    GROUP BY ALL
),
starts AS (
    SELECT lease_id, report_month AS first_month
    FROM months
    QUALIFY report_month - INTERVAL 1 MONTH IS DISTINCT FROM
            lag(report_month) OVER (PARTITION BY lease_id ORDER BY report_month)
)
SELECT months.lease_id, first_month, max(report_month) AS last_month, count(*) AS month_count,
       max(peak) AS peak_overproduction_bbl, operator_number, organization_name
FROM months ASOF JOIN starts ON months.lease_id = starts.lease_id AND report_month >= first_month
GROUP BY ALL
