"""Column expressions for timestamps, prices, archive keys and the JSON codec."""
