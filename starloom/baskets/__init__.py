"""Market-basket mining, the rule store and recommendations."""
