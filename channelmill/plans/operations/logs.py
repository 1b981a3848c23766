"""Derive run status, notifications and attempt durations from the service logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelmill.functions.times import MICROS_PER_SECOND, micros_between
from channelmill.lake import Lake
from channelmill.operators.events import (
    is_failure,
    build_notification,
    get_terminal_log_records,
)
from channelmill.operators.sequences import build_ordered_groups
from channelmill.sinks.run_log import RunLog, format_log_line
from channelmill.sources.tables import read_table

SERVICE_LOG = "service_log"
NOTIFICATION_OUTBOX = "notification_outbox"
TRANSFORM_LIMIT_SECONDS = 300


def append_new_records(log: RunLog, incoming_records: DataFrame) -> None:
    """Deduplicate the incoming records and append those not already in the log."""
    records = incoming_records.distinct()
    if log.exists():
        records = records.join(log.read("log_id bigint"), "log_id", "left_anti")
    common_fields = {
        name: F.col(name)
        for name in ("log_level", "service", "correlation_id", "message", "log_id")
    }
    extra_fields = {
        name: F.col("extra")[name]
        for name in incoming_records.schema["extra"].dataType.names
    }
    log.append(
        records.select(
            format_log_line(
                {"timestamp": F.col("logged_at"), **common_fields}, extra_fields
            )
        )
    )


def structured_run_log(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Store the service records in one JSON log and summarize each run's progress from the stored log."""
    log = RunLog(spark, Lake(spark, lake_dir).path(SERVICE_LOG))
    append_new_records(log, read_table(spark, data_dir, "run_logs"))
    sort_key = F.struct("timestamp", "log_id")
    is_attempt_start = (F.col("service") == "transform") & (
        F.col("message") == "started"
    )
    return (
        log.read("log_id bigint", "cause string")
        .filter(F.col("correlation_id").isNotNull())
        .groupBy("correlation_id")
        .agg(
            F.count("*").alias("records"),
            F.count_if(is_failure()).alias("failures"),
            F.min("timestamp").alias("first_at"),
            F.max("timestamp").alias("last_at"),
            F.max_by("service", sort_key).alias("last_service"),
            F.max_by("message", sort_key).alias("last_message"),
            F.max_by("cause", F.when(F.col("cause").isNotNull(), sort_key)).alias(
                "last_cause"
            ),
            F.count_if(is_attempt_start).alias("transform_attempts"),
        )
    )


def run_notifications(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Upsert a success or failure notification into the outbox for every run that has ended.

    Each run has one notification, which is rewritten only if a later terminal record changes it.
    """
    terminal_records = get_terminal_log_records(read_table(spark, data_dir, "run_logs"))
    notification_columns = build_notification(
        F.col("message") == "succeeded", "correlation_id", F.col("extra.cause")
    )
    notifications = terminal_records.withColumns(notification_columns).select(
        "correlation_id", F.col("logged_at").alias("ended_at"), *notification_columns
    )
    outbox = Lake(spark, lake_dir).keyed_table(NOTIFICATION_OUTBOX, ["correlation_id"])
    outbox.upsert_changes(notifications)
    return outbox.read()


def transform_attempt_durations(
    spark: SparkSession, data_dir: str, limit_seconds: int = TRANSFORM_LIMIT_SECONDS
) -> DataFrame:
    """Reconstruct each transform job attempt from the log and compare its duration with the time limit."""
    transform_logs = read_table(spark, data_dir, "run_logs").filter(
        "service = 'transform' AND correlation_id IS NOT NULL"
    )
    sort_columns = ["logged_at", "log_id"]
    records = transform_logs.select("correlation_id", *sort_columns, "message")
    records_by_run = build_ordered_groups(
        records, ["correlation_id"], sort_columns, thin=lambda df: df.distinct()
    )
    with_attempt_numbers = records_by_run.with_running_total(
        attempt=F.col("message").eqNullSafe("started").cast("int")
    )
    last_message = F.max_by("message", F.struct(*sort_columns))
    duration_seconds = (
        micros_between(F.min("logged_at"), F.max("logged_at")) / MICROS_PER_SECOND
    )
    return (
        with_attempt_numbers.rows.filter("attempt > 0")
        .groupBy("correlation_id", F.col("attempt").cast("int").alias("attempt_no"))
        .agg(
            F.min("logged_at").alias("started_at"),
            F.when(last_message.isin("finished", "failed"), last_message)
            .otherwise("unfinished")
            .alias("outcome"),
            duration_seconds.alias("seconds"),
            (duration_seconds > limit_seconds).alias("over_limit"),
        )
    )
