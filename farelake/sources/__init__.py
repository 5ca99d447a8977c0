"""Readers and writers for raw files, CSV, Parquet tables, databases and the catalog."""
