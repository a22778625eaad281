"""Revenue and demand forecasts, fitted for all series at once."""
