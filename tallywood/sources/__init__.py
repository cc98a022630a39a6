"""Readers and writers for CSV files and Parquet tables."""
