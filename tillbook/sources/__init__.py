"""Readers and writers for Parquet tables, CSV files, databases, the catalog and shared scratch space."""
