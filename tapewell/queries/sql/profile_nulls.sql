{{parts/missing_values production_root}}
UNION ALL {{parts/missing_values production_cycle}}
UNION ALL {{parts/missing_values production_report}}
UNION ALL {{parts/missing_values p4_root}}
UNION ALL {{parts/missing_values p5_organizations}}
UNION ALL {{parts/missing_values wells_root}}
UNION ALL {{parts/missing_values wells_completion}}
UNION ALL {{parts/missing_values wells_new_location}}
