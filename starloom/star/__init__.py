"""Star schema: conformed sales, dimension tables and the sales fact table."""
