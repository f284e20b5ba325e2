"""Data sources and sinks: flat tape files, Parquet directories, the warehouse and scratch storage."""
