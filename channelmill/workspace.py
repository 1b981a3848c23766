"""Helpers for materializing intermediate results on shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from channelmill.files import ManagedDirectory

Name = TypeVar("Name")
Result = TypeVar("Result")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may do without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="channelmill-"))
    return sc.getCheckpointDir()


@cache
def _get_session_folder(spark: SparkSession, parent: str) -> str:
    session_dir = ManagedDirectory(spark, f"{parent}/channelmill-{uuid.uuid4().hex}")
    session_dir.remove_at_exit()
    return session_dir.path


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path on shared storage that is cleaned up when the application exits."""
    return f"{_get_session_folder(spark, get_shared_folder(spark))}/{label}-{uuid.uuid4().hex[:12]}"


def _materialize_to_path(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute `rows` once and truncate the lineage.

    The result is stored as Parquet, so downstream steps can still prune columns and Spark plans joins from actual sizes.
    """
    return _materialize_to_path(
        rows.sparkSession, rows, scratch_path(rows.sparkSession, "rows")
    )


@contextmanager
def staging(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a `materialize` function whose files are deleted when the context exits, even on error."""
    staging_dir = ManagedDirectory(spark, scratch_path(spark, "staging"))
    try:
        yield lambda rows: _materialize_to_path(
            spark, rows, f"{staging_dir.path}/{uuid.uuid4().hex}"
        )
    finally:
        staging_dir.remove()


def run_named_in_parallel(
    spark: SparkSession, actions: Mapping[Name, Callable[[], Result]]
) -> dict[Name, Result]:
    """Run independent Spark actions concurrently so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(action))
            for name, action in actions.items()
        }
    return {name: future.result() for name, future in futures.items()}


def run_in_parallel(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run unnamed actions with `run_named_in_parallel` and return their results in argument order."""
    return list(run_named_in_parallel(spark, dict(enumerate(actions))).values())
