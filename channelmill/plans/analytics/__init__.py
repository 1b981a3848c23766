"""Reports on videos, tags and audiences."""
