"""Structured Streaming jobs. Each monitors a directory for new Parquet files and updates an output table."""
