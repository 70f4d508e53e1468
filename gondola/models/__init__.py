"""Models fitted on warehouse data: store price levels and segments, categories, price imputation and forecasts."""
