"""Data profiling, constraint checks and reconciliation."""
