"""Readers and writers: Parquet tables, raw event CSV files, CSV exports and keyed tables."""
