"""Data quality rules and audits for landed data."""
