WITH {{parts/from_tapes}}
FROM ({{parts/view_row_counts}})
