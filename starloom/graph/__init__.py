"""Reading, updating and exporting the property graph of customers, orders and products."""
