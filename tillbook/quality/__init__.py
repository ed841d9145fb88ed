"""Data quality: constraint checks on exports and stored tables, column profiling and reconciliation."""
