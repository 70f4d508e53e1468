"""Data quality checks for declared constraints, and audits of deliveries and the fact table."""
