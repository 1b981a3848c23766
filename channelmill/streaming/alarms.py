"""Failure alarms on the log stream.

The queries are stateless. Each micro-batch appends its failures to a table and recomputes the affected windows
from it, reading only the relevant days. Late and duplicate records are therefore counted exactly once, and the
cost of a batch does not grow with history.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from channelmill.functions.columns import floor_div
from channelmill.functions.times import SECONDS_PER_DAY
from channelmill.lake import Lake
from channelmill.operators.events import is_failure
from channelmill.operators.frames import union_all
from channelmill.operators.sequences import with_island_id
from channelmill.operators.skew import lookup
from channelmill.sinks.keyed import KeyedTable
from channelmill.sinks.loads import Load
from channelmill.streaming.runner import run_stream, open_stream
from channelmill.workspace import staging

ALARMS_TABLE = "failure_alarms"
EPISODES_TABLE = "alarm_episodes"
FAILURES_TABLE = "failures"

ALARM_WINDOW_SECONDS = 600

_WINDOW_KEY = ["service", "window_no"]


def _window_no(timestamp_col: str) -> Column:
    return floor_div(F.unix_seconds(timestamp_col), ALARM_WINDOW_SECONDS)


def _window_start(window_no: Column) -> Column:
    return F.timestamp_seconds(window_no * ALARM_WINDOW_SECONDS)


def _window_day() -> Column:
    return floor_div(F.col("window_no"), SECONDS_PER_DAY // ALARM_WINDOW_SECONDS)


def _open_failure_stream(lake: Lake, data_dir: str, *extra_columns: str) -> DataFrame:
    logs = open_stream(
        lake,
        data_dir,
        "run_logs",
        ["log_id", "logged_at", "service", "log_level", *extra_columns],
    )
    return logs.filter(is_failure()).select(
        "log_id", "service", _window_no("logged_at").alias("window_no"), *extra_columns
    )


def _store_failures(load: Load, batch: DataFrame) -> DataFrame:
    """Append a batch to the failures table and return the affected windows."""
    load.append(
        FAILURES_TABLE,
        batch.distinct().withColumn("day", _window_day()).sortWithinPartitions("day"),
    )
    return load.written(FAILURES_TABLE).select(*_WINDOW_KEY).distinct()


def _read_window_failures(load: Load, windows: DataFrame) -> DataFrame:
    """Return deduplicated failures joined to `windows`. Parquet predicate pushdown skips other days."""
    days = windows.agg(F.collect_set(_window_day())).first()[0]
    failures = load.scan(FAILURES_TABLE).filter(
        f"day IN ({', '.join(map(str, days)) or 'NULL'})"
    )
    return lookup(failures.drop("load_id").distinct(), windows, _WINDOW_KEY)


def _update_alarms(alarms: KeyedTable, batch: DataFrame) -> None:
    with alarms.changing() as load:
        failure_counts = (
            _read_window_failures(load, _store_failures(load, batch))
            .groupBy(*_WINDOW_KEY)
            .count()
        )
        bounds = {
            "window_start": _window_start(F.col("window_no")),
            "window_end": _window_start(F.col("window_no") + 1),
        }
        load.append(
            alarms.name,
            failure_counts.withColumns(bounds).select(
                "service", *bounds, F.col("count").alias("failures")
            ),
        )


def _update_episodes(episodes: KeyedTable, batch: DataFrame) -> None:
    """Recompute episodes that overlap or adjoin a batch. Superseded episodes remain as tombstone rows."""
    with episodes.changing() as load, staging(batch.sparkSession) as stage:
        windows = batch_windows = _store_failures(load, batch)
        stale_episodes = []
        if (
            episodes.exists()
            and (min_window_no := batch_windows.agg(F.min("window_no")).first()[0])
            is not None
        ):
            recent_episodes = episodes.read(
                ever=F.col("cleared_at") >= _window_start(F.lit(min_window_no))
            ).filter("failures > 0")
            window_numbers = F.explode(
                F.sequence(_window_no("raised_at"), _window_no("cleared_at") - 1)
            ).alias("window_no")
            padded_windows = batch_windows.selectExpr(
                "service",
                "explode(sequence(window_no - 1, window_no + 1)) AS window_no",
            )
            overlaps = recent_episodes.select(
                *episodes.key, "cleared_at", window_numbers
            ).join(padded_windows, _WINDOW_KEY, "left_semi")
            stale_episodes = [stage(overlaps.drop("window_no").distinct())]
            windows = batch_windows.union(
                stale_episodes[0].select("service", window_numbers)
            ).distinct()
        islands = stage(with_island_id(windows, ["service"], F.col("window_no")))
        updated_episodes = (
            _read_window_failures(load, islands)
            .groupBy("service", "stretch")
            .agg(
                _window_start(F.min("window_no")).alias("raised_at"),
                _window_start(F.max("window_no") + 1).alias("cleared_at"),
                F.count("*").alias("failures"),
                F.count_distinct("correlation_id").alias("runs_affected"),
            )
        )
        max_exprs = (
            F.max(name).alias(name)
            for name in ("cleared_at", "failures", "runs_affected")
        )
        load.append(
            episodes.name,
            union_all([updated_episodes, *stale_episodes])
            .groupBy(*episodes.key)
            .agg(*max_exprs),
        )


def failure_alarms_stream(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Raise an alarm for every service and ten-minute window with a failure.

    An alarm is written on the first failure, without waiting for the window to close. Late records update it.
    """
    lake = Lake(spark, lake_dir)
    alarms = lake.keyed_table(ALARMS_TABLE, ["service", "window_start"])
    run_stream(
        lake,
        ALARMS_TABLE,
        _open_failure_stream(lake, data_dir),
        partial(_update_alarms, alarms),
    )
    return alarms.read()


def alarm_episodes_stream(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Merge adjacent alarm windows into episodes, so that an outage is raised once and cleared once.

    If a late failure fills the gap between two episodes, a single merged episode replaces them.
    """
    lake = Lake(spark, lake_dir)
    episodes = lake.keyed_table(EPISODES_TABLE, ["service", "raised_at"])
    run_stream(
        lake,
        EPISODES_TABLE,
        _open_failure_stream(lake, data_dir, "correlation_id"),
        partial(_update_episodes, episodes),
    )
    return episodes.read().filter("failures > 0")
