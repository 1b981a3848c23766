"""Reusable DataFrame transformations, all designed to handle heavily skewed keys."""
