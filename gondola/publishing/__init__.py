"""Outputs for downstream tools: a wide snapshot, dashboard panels, a price list, catalog tables and a database."""
