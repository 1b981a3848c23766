"""Load, repair and compact stored tables."""
