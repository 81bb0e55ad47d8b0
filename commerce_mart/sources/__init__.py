"""Readers for Parquet exports, ZIP archives and extracted CSV files."""
