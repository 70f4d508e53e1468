"""I/O for delimited files, Parquet tables, databases and shared scratch storage."""
