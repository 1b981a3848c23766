"""Run messages exchanged between services: manifests, completion events, terminal log records and notifications."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from channelmill import layout
from channelmill.functions.columns import any_of, named_struct
from channelmill.model import KINDS
from channelmill.operators.ranking import latest_per_key

# The source and type of the event emitted when an extract completes.
EVENT_SOURCE = "my-scraper"
EVENT_DETAIL_TYPE = "ScrapingCompleted"

# Notification templates for a finished run.
SUCCESS_MESSAGE = "ETL Pipeline SUCCESS ID: %s"
FAILURE_MESSAGE = "ETL Pipeline FAILED for ID: %s. Error: %s"

# The messages the workflow service logs when a run ends, and the log levels that indicate a failure.
TERMINAL_STATUSES = ("succeeded", "job failed", "crawl failed")
FAILURE_LEVELS = ("ERROR", "FATAL")

DEFAULT_BUCKET = "media-lake.example"


def build_manifest(bucket_name: str) -> dict[str, Column]:
    """Build the manifest columns for a run. The row must have `artist_name_display` and `artist_name_slug`."""
    base_path = F.format_string(
        "%s/channel=%s/workflow=%s/", F.lit(bucket_name), "channel", "workflow"
    )
    input_paths = [
        F.format_string(f"s3://%s{layout.raw_file_path(kind.name)}", base_path)
        for kind in KINDS
    ]
    return {
        "bucket_name": F.lit(bucket_name),
        "input_keys": F.array(*input_paths),
        "correlation_id": F.col("workflow"),
        "report_base_path": F.concat(base_path, F.lit(f"{layout.REPORT_AREA}/")),
        "processed_base_path": F.concat(base_path, F.lit(f"{layout.PROCESSED_AREA}/")),
        "artist_name_display": F.col("artist_name_display"),
        "artist_name_slug": F.col("artist_name_slug"),
    }


def build_completion_events(runs: DataFrame, bucket_name: str) -> DataFrame:
    """Build a completion event for each run, in the event bus format. Re-emitting a run reuses its event id."""
    return runs.select(
        F.sha2("workflow", 256).alias("event_id"),
        F.current_timestamp().alias("event_time"),
        F.lit(EVENT_SOURCE).alias("source"),
        F.lit(EVENT_DETAIL_TYPE).alias("detail_type"),
        named_struct(statusCode=F.lit(200), **build_manifest(bucket_name)).alias(
            "detail"
        ),
    )


def parse_completion_events(events: DataFrame) -> DataFrame:
    """Filter to completion events, adding `correlation_id` and a rejection `reason` for any that cannot start a run."""
    detail = F.col("detail")
    reason = (
        F.when(detail.isNull(), "no_detail")
        .when(detail.correlation_id.isNull(), "no_correlation_id")
        .when(
            any_of(F.get(detail.input_keys, n).isNull() for n in range(len(KINDS))),
            "bad_input_keys",
        )
        .when(
            detail.processed_base_path.isNull() | detail.report_base_path.isNull(),
            "no_path",
        )
        .when(detail.artist_name_slug.isNull(), "no_slug")
    )
    completions = events.filter(
        (F.col("source") == EVENT_SOURCE) & (F.col("detail_type") == EVENT_DETAIL_TYPE)
    )
    return completions.withColumns(
        {"correlation_id": detail.correlation_id, "reason": reason}
    )


def run_requests(completions: DataFrame) -> DataFrame:
    """Build each run's transform arguments from its earliest valid completion event. Supports streaming input."""
    request = named_struct(
        event_time="event_time",
        event_id="event_id",
        artist_name_slug="detail.artist_name_slug",
        **{
            f"input_path_{kind.name}": F.get("detail.input_keys", n)
            for n, kind in enumerate(KINDS)
        },
        processed_base_path="detail.processed_base_path",
        report_base_path="detail.report_base_path",
    )
    valid_events = completions.filter(F.col("reason").isNull())
    return (
        valid_events.groupBy("correlation_id")
        .agg(F.min(request).alias("first"))
        .select("correlation_id", "first.*")
    )


def is_failure() -> Column:
    return F.col("log_level").isin(*FAILURE_LEVELS)


def get_terminal_log_records(log: DataFrame) -> DataFrame:
    """Return the workflow service's latest terminal log record for each run."""
    terminal_records = log.filter(
        (F.col("service") == "workflow") & F.col("message").isin(*TERMINAL_STATUSES)
    )
    return latest_per_key(
        terminal_records.filter("correlation_id IS NOT NULL"),
        ["correlation_id"],
        ["logged_at", "log_id"],
    )


def build_notification(
    succeeded: Column, correlation_id_col: str, cause: Column
) -> dict[str, Column]:
    """Build the `status` and `message` columns of a run's success or failure notification."""
    failure_message = F.format_string(
        FAILURE_MESSAGE, correlation_id_col, F.coalesce(cause, F.lit(""))
    )
    return {
        "status": F.when(succeeded, "SUCCESS").otherwise("FAILED"),
        "message": F.when(
            succeeded, F.format_string(SUCCESS_MESSAGE, correlation_id_col)
        ).otherwise(failure_message),
    }
