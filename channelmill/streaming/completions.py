"""Streaming jobs that use completion events to maintain the run requests table and detect extract timeouts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelmill.lake import Lake
from channelmill.operators.events import parse_completion_events, run_requests
from channelmill.operators.frames import union_all
from channelmill.operators.matching import first_finish_within
from channelmill.operators.skew import lookup
from channelmill.sinks.keyed import KeyedTable
from channelmill.streaming.runner import (
    run_stream,
    upsert_streaming_aggregate,
    open_stream,
)
from channelmill.workspace import run_in_parallel

RUN_REQUESTS = "run_requests"
EXTRACT_ATTEMPTS = "extract_attempts"
EXTRACT_SIGNALS = "extract_signals"

EXTRACT_LIMIT_SECONDS = 300


def completion_events_stream(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Maintain a table of transform job arguments, taken from each run's earliest valid completion event."""
    lake = Lake(spark, lake_dir)
    requests = run_requests(
        parse_completion_events(open_stream(lake, data_dir, "bus_events"))
    )
    requests = requests.select(
        *dict.fromkeys(["correlation_id", "event_id", *requests.columns])
    )
    return upsert_streaming_aggregate(
        lake, lake.keyed_table(RUN_REQUESTS, ["correlation_id"]), requests
    )


def _resolve_attempts(
    attempts: KeyedTable, signals: DataFrame, limit_seconds: int
) -> None:
    """Append a batch of start and completion signals, then re-evaluate the attempts it may affect.

    These are attempts of the batch's runs that started within `limit_seconds` of its time range. The filter on
    `second` is pushed down to Parquet, so a batch does not scan the full signal history.
    """
    with attempts.changing() as load:
        load.append(EXTRACT_SIGNALS, signals)
        new_signals = load.written(EXTRACT_SIGNALS)
        min_second, max_second = (
            second or 0
            for second in new_signals.agg(F.min("second"), F.max("second")).first()
        )
        signals_in_range = load.scan(EXTRACT_SIGNALS).filter(
            F.col("second").between(
                min_second - limit_seconds, max_second + limit_seconds
            )
        )
        run_signals = lookup(
            signals_in_range,
            new_signals.select("correlation_id").distinct(),
            "correlation_id",
            "left_semi",
        )
        distinct_signals = run_signals.select(
            "log_id", "correlation_id", "started_at", "completed_at"
        ).distinct()
        matched = first_finish_within(
            distinct_signals,
            "correlation_id",
            "started_at",
            "completed_at",
            limit_seconds,
            signals_in_range,
        )
        updated_attempts = matched.filter(F.unix_seconds("started_at") <= max_second)
        load.append(
            attempts.name,
            updated_attempts.withColumn("timed_out", F.col("completed_at").isNull()),
        )


def extract_timeouts_stream(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    limit_seconds: int = EXTRACT_LIMIT_SECONDS,
) -> DataFrame:
    """Match extract starts to completion events and flag attempts that timed out.

    A stream-stream join could only report timeouts by dropping data that arrives behind its watermark. Instead,
    an attempt is marked as timed out and corrected when its completion arrives, however late.
    """
    lake = Lake(spark, lake_dir)
    log_columns = ["log_id", "logged_at", "service", "correlation_id", "message"]
    logs, events = run_in_parallel(
        spark,
        lambda: open_stream(lake, data_dir, "run_logs", log_columns),
        lambda: open_stream(lake, data_dir, "bus_events"),
    )
    starts = logs.filter("service = 'extract' AND message = 'started'")
    signals = union_all(
        [
            starts.selectExpr("correlation_id", "log_id", "logged_at AS started_at"),
            parse_completion_events(events).selectExpr(
                "correlation_id", "event_time AS completed_at"
            ),
        ]
    ).filter(F.col("correlation_id").isNotNull())
    signals = signals.withColumn(
        "second", F.unix_seconds(F.coalesce("started_at", "completed_at"))
    )
    attempts = lake.keyed_table(EXTRACT_ATTEMPTS, ["log_id"])
    run_stream(
        lake,
        EXTRACT_ATTEMPTS,
        signals,
        lambda batch: _resolve_attempts(attempts, batch, limit_seconds),
    )
    return attempts.read()
