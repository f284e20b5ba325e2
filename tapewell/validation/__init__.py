"""Two-tier data quality checks: hard failures block a table from being written, while soft failures only warn."""
