"""Statistical models of prices, trained on Spark and applied as column expressions."""
