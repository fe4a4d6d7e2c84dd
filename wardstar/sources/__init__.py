"""Readers and writers for Parquet extracts, the change log, CSV files and published tables."""
