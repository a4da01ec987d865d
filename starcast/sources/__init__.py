"""Readers and writers for the Parquet tables, CSV files and JSON Lines files."""
