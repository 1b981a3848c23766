"""Test helpers for creating Spark sessions, running jobs concurrently and injecting failures."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from channelmill import settings
from channelmill.sinks.loads import Load, LoadFolder

# Thresholds low enough that a few rows count as an oversized group, so small tables exercise the hot-key code paths.
TINY_LIMITS = {
    settings.MAX_GROUP_ROWS.key: 3,
    settings.MAX_CHAIN_NODES.key: 3,
    settings.MAX_NAMED_RUNS.key: 1,
    settings.MAX_LISTED_RUNS.key: 1,
    settings.MAX_BROADCAST_RUNS.key: 1,
    settings.SPLIT_BYTES.key: 300,
    settings.LINES_PER_FILE.key: 7,
    settings.TILE_SIZE.key: 3,
    settings.MAX_UPSERTS.key: 2,
}


def start_session(
    work_dir: Path, extra_config: Mapping[str, object] | None = None
) -> SparkSession:
    """Start a session with ANSI mode and a non-UTC time zone to expose unsafe casts and date arithmetic bugs."""
    base_config = {
        "spark.sql.shuffle.partitions": 8,
        "spark.sql.ansi.enabled": True,
        "spark.sql.session.timeZone": "America/New_York",
        "spark.checkpoint.dir": str(work_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(work_dir / "warehouse"),
        "spark.driver.memory": "4g",
        # Tests compile a lot of code but run it on few rows, so the JVM's optimizing compiler isn't worth its overhead.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.codegen.cache.maxEntries": 5_000,
        "spark.sql.ui.retainedExecutions": 10,
        "spark.sql.ui.explainMode": "simple",
        "spark.python.sql.dataFrameDebugging.enabled": False,
        "spark.ui.enabled": False,
        "spark.ui.showConsoleProgress": False,
    }
    session = (
        SparkSession.builder.master("local[*]")
        .config(map={**base_config, **(extra_config or {})})
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


def with_settings(spark: SparkSession, overrides: Mapping[str, object]) -> SparkSession:
    """Return a new session on the same SparkContext with the given config overrides."""
    session = spark.newSession()
    for key, value in overrides.items():
        session.conf.set(key, value)
    return session


def get_selected_names(request: pytest.FixtureRequest) -> list[str]:
    """Return the distinct `name` parameters of the selected tests that use the requesting fixture."""
    # Restrict to the requesting module, since other modules have fixtures of the same name.
    module_items = (item for item in request.session.items if item.path == request.path)
    dependent_items = (
        item for item in module_items if request.fixturename in item.fixturenames
    )
    return list(dict.fromkeys(item.callspec.params["name"] for item in dependent_items))


def run_concurrently(
    run_job: Callable[[str], object], names: Iterable[str]
) -> dict[str, Future]:
    """Run small jobs in a thread pool, since a single job leaves most cores idle."""
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {name: pool.submit(run_job, name) for name in names}


def simulate_executor_loss(spark) -> None:
    """Invalidate all shuffle output and cached blocks, as Spark does when their executor is lost."""
    context = spark.sparkContext._jsc
    spark_env = context.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(context.getPersistentRDDs()):
        spark_env.blockManager().master().removeRdd(rdd_id, True)


@contextmanager
def stopped_at_commit(folder_name: str, *, committed: bool = False) -> Iterator[None]:
    """Inject and expect a failure just before the first commit to `folder_name`, or just after it if `committed`."""
    original_load = LoadFolder.load

    @contextmanager
    def failing_load(folder: LoadFolder, based_on: int | None = None) -> Iterator[Load]:
        should_fail = folder.root.endswith(f"/{folder_name}")
        with original_load(folder, based_on) as pending_load:
            yield pending_load
            if should_fail and not committed:
                raise RuntimeError("power cut")
        if should_fail:
            raise RuntimeError("power cut")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="power cut"
    ):
        patch.setattr(LoadFolder, "load", failing_load)
        yield
