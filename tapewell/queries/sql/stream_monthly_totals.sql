-- Once all reports have arrived, the running totals are those of the view.
{{view_total_by_month_district}}
