"""Publishing film tables as year-partitioned Parquet."""
