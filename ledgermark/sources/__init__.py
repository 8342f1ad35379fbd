"""Readers and writers for Parquet tables, input CSV files, CSV exports and job outputs."""
