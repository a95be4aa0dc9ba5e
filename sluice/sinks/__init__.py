"""Table storage: Parquet tables partitioned by day, replaced a partition at a time."""
