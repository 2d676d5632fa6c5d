"""Readers and writers: parquet tables, CSV files, JDBC sources and published tables."""
