"""SparkSession setup for the CLI. Library functions accept any session and do not modify its configuration."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark import SparkConf, SparkContext
from pyspark.sql import SparkSession

# Store streaming state on disk so that it is not limited by heap size.
ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Apply skew join optimization even if it introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Larger jobs generate more classes than the default codegen cache holds, causing repeated recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    **ROCKSDB_STATE_CONFIG,
}


def build_session(app_name: str) -> SparkSession:
    """Return the active session, or create one using `DEFAULTS` for any settings not provided at submit time."""
    if active_session := SparkSession.getActiveSession():
        return active_session
    # SparkConf only picks up spark-submit settings once the JVM has started.
    SparkContext._ensure_initialized()
    conf = SparkConf().setAppName(app_name)
    for key, value in DEFAULTS.items():
        conf.setIfMissing(key, value)
    return SparkSession.builder.config(conf=conf).getOrCreate()


def clone_session(spark: SparkSession, overrides: Mapping[str, str]) -> SparkSession:
    """Return a clone of `spark` with config `overrides` applied, leaving the original session unchanged."""
    session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    for key, value in overrides.items():
        session.conf.set(key, value)
    return session
