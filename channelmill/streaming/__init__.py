"""Structured Streaming jobs.

By default, a job processes all available data and stops. With a `lake_dir`, the next run resumes from the
checkpoint stored there; without one, the whole table is replayed in micro-batches into a new lake.
With both `lake_dir` and `spark.channelmill.triggerSeconds` set, a job runs until it is stopped.
"""
