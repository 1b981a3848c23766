"""Maintenance and monitoring jobs for the lake and its runs: logs, events and the object listing."""
