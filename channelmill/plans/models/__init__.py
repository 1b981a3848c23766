"""Models fitted on the harvested data."""
