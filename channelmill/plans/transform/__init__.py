"""Transform landed rows into published tables."""
