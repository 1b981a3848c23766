"""Build current-state and history tables from weekly snapshots."""
