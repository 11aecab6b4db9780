"""Sales targets and dashboard reports."""
