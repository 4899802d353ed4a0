"""The Parquet warehouse and shared scratch space for jobs."""
