"""Column expressions shared by all jobs: text parsing, JSON, money and value standardization."""
