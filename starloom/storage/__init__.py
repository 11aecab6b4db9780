"""Warehouse tables stored as plain Parquet, with explicit schemas and atomic commits."""
