"""Readers and writers: Parquet tables, CSV files and CSV lines."""
