"""Readers for tables, download folders, archives, CSV and Parquet."""
