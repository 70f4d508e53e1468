"""General-purpose DataFrame operators that stay distributed even under heavy key skew."""
