"""Run progress reports: the weekly funnel from schedule to warehouse, and stalled run detection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from channelmill import layout
from channelmill.functions.times import (
    MICROS_PER_SECOND,
    local_week_start,
    micros_between,
)
from channelmill.model import SCHEDULE_ZONE
from channelmill.operators.events import (
    DEFAULT_BUCKET,
    TERMINAL_STATUSES,
    parse_completion_events,
)
from channelmill.operators.frames import union_all
from channelmill.operators.matching import first_finish_within
from channelmill.plans.operations.objects import collect_missing_kinds, get_run_objects
from channelmill.sources.tables import read_table

# The orchestrator's workflow timeout. A timeout triggers neither a rollback nor a notification.
WORKFLOW_LIMIT_SECONDS = 900


def _matches_message(service: str, *messages: str) -> Column:
    return (F.col("service") == service) & F.col("message").isin(*messages)


def _workflow_time_aggregates() -> list[Column]:
    """Return log aggregates for a workflow's first start time and latest terminal status (`ending`)."""
    is_terminal = _matches_message("workflow", *TERMINAL_STATUSES)
    return [
        F.min(
            F.when(_matches_message("workflow", "started"), F.col("logged_at"))
        ).alias("workflow_started_at"),
        F.max_by("message", F.when(is_terminal, F.struct("logged_at", "log_id"))).alias(
            "ending"
        ),
    ]


def _find_timed_out_attempts(logs: DataFrame, limit_seconds: int) -> DataFrame:
    """Find attempts with no terminal status within the timeout, using the latest log timestamp as the current time."""
    is_start = _matches_message("workflow", "started")
    is_terminal = _matches_message("workflow", *TERMINAL_STATUSES)
    time_columns = {
        "began": F.when(is_start, F.col("logged_at")),
        "ended": F.when(is_terminal, F.col("logged_at")),
    }
    status_logs = logs.filter(
        (is_start | is_terminal) & F.col("correlation_id").isNotNull()
    )
    status_logs = status_logs.withColumns(time_columns).select(
        "correlation_id", *time_columns
    )
    attempts = first_finish_within(
        status_logs.distinct(), "correlation_id", "began", "ended", limit_seconds
    )
    is_past_deadline = (
        micros_between("began", logs.select(F.max("logged_at")).scalar())
        > limit_seconds * MICROS_PER_SECOND
    )
    return attempts.filter(F.col("ended").isNull() & is_past_deadline).select(
        "correlation_id", F.lit(True).alias("overdue")
    )


def weekly_run_funnel(
    spark: SparkSession,
    data_dir: str,
    zone: str = SCHEDULE_ZONE,
    limit_seconds: int = WORKFLOW_LIMIT_SECONDS,
) -> DataFrame:
    """Count how many runs started each week were extracted, announced, transformed and reported as successful.

    Weeks use the schedule's time zone. Each stage is counted independently, so a missing log record can give
    a later stage a higher count than an earlier one. `over_limit` counts runs with an attempt that finished
    late or never; each attempt is measured from its start to the next terminal status.
    """
    events = parse_completion_events(read_table(spark, data_dir, "bus_events")).filter(
        "reason IS NULL"
    )
    logs = read_table(spark, data_dir, "run_logs")
    run_records = union_all(
        [
            logs,
            events.select("correlation_id", "event_id"),
            _find_timed_out_attempts(logs, limit_seconds),
        ]
    )
    run_progress = run_records.groupBy(F.col("correlation_id").alias("workflow")).agg(
        F.bool_or(_matches_message("extract", "finished")).alias("extracted"),
        (F.count("event_id") > 0).alias("announced"),
        F.bool_or(_matches_message("transform", "finished")).alias("transformed"),
        F.bool_or("overdue").alias("overdue"),
        *_workflow_time_aggregates(),
    )
    runs = read_table(spark, data_dir, "channel_runs").join(
        run_progress, "workflow", "left"
    )
    return runs.groupBy(local_week_start("started_at", zone).alias("week_start")).agg(
        F.count("*").alias("started"),
        *(
            F.count_if(stage).alias(stage)
            for stage in ("extracted", "announced", "transformed")
        ),
        F.count_if(F.col("ending") == "succeeded").alias("succeeded"),
        F.count_if(F.col("ending") != "succeeded").alias("failed"),
        F.count_if("overdue").alias("over_limit"),
    )


def stalled_runs(
    spark: SparkSession,
    data_dir: str,
    limit_seconds: int = WORKFLOW_LIMIT_SECONDS,
    bucket_name: str = DEFAULT_BUCKET,
) -> DataFrame:
    """Find workflows that timed out without a terminal status, and list their missing processed tables.

    These runs trigger no rollback or notification, so they may leave partial output. A table counts as
    written once its `_SUCCESS` marker exists in the given bucket. The latest log timestamp is used as the
    current time.
    """
    logs = read_table(spark, data_dir, "run_logs")
    objects = get_run_objects(
        read_table(spark, data_dir, "lake_objects").filter(
            F.col("bucket_name") == bucket_name
        )
    )
    run_records = union_all(
        [logs, objects.select(F.col("workflow").alias("correlation_id"), "inner_key")]
    )
    latest_log_time = logs.select(F.max("logged_at")).scalar()
    return (
        run_records.filter(F.col("correlation_id").isNotNull())
        .groupBy("correlation_id")
        .agg(
            *_workflow_time_aggregates(),
            F.max(F.struct("logged_at", "log_id", "service", "message")).alias("last"),
            collect_missing_kinds(
                lambda kind: f"{layout.PROCESSED_AREA}/{kind.processed_table}/_SUCCESS"
            ).alias("unwritten"),
        )
        .filter(
            F.col("ending").isNull()
            & (
                micros_between("workflow_started_at", latest_log_time)
                > limit_seconds * MICROS_PER_SECOND
            )
        )
        .select(
            "correlation_id",
            "workflow_started_at",
            F.col("last.logged_at").alias("last_seen_at"),
            F.col("last.service").alias("last_service"),
            F.col("last.message").alias("last_message"),
            F.col("unwritten").alias("unwritten_kinds"),
        )
    )
