"""Exchange rates and conversion of sales to USD."""
