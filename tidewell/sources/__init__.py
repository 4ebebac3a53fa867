"""Readers and writers: CSV, JSON lines and batch-partitioned Parquet tables."""
