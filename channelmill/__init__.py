"""Spark jobs that turn weekly extracts of video channel data into validated, queryable tables."""

__version__ = "0.1.0"
