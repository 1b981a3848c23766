"""Batch jobs and reports.

Each takes a SparkSession and `data_dir`, the input table directory, and returns a DataFrame. Jobs that write
output also take `lake_dir`; if omitted, they use a new temporary lake that lasts until the application exits.
"""
