"""Price analytics beyond the dashboard reports: comparisons, distributions, history, trends and coverage."""
