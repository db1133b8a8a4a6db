"""Feed descriptions and readers: loaded Parquet feed tables and raw delivered CSV/JSON files."""
