"""End-to-end workflow: each completion event triggers its run's transform and produces a status message."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelmill.lake import Lake
from channelmill.model import KINDS, RUN, RecordKind
from channelmill.operators.cleaning import clean, clean_stored
from channelmill.operators.events import parse_completion_events, run_requests
from channelmill.operators.frames import collect_if_small, get_distinct_runs
from channelmill.operators.skew import lookup
from channelmill.plans.extract.harvest import (
    EVENT_OUTBOX,
    ResponseArchive,
    land_runs,
    read_outbox_events,
)
from channelmill.plans.transform.announced import (
    get_message_table,
    build_workflow_messages,
    transform_requests,
)
from channelmill.plans.transform.publishing import publish_runs, read_warehouse_rows
from channelmill.sinks.run_files import store_at
from channelmill.sources.replay import stream_folder
from channelmill.sources.tables import SCHEMAS, read_all_landed, read_table
from channelmill.streaming.runner import run_stream, open_stream
from channelmill.workspace import staging, run_in_parallel

INVALID_EVENTS = "unusable_events"

# Takes materialized run requests, publishes the runs that pass validation, and returns each run's outcome.
Transform = Callable[[DataFrame], DataFrame]


def transform_landed_rows(lake: Lake, data_dir: str, requests: DataFrame) -> DataFrame:
    """Transform the requested runs from the landed tables. Each workflow is one run, assigned to a single channel."""
    landed = read_all_landed(lake.spark, data_dir)
    if (collected_runs := collect_if_small(requests.select("workflow"))) is not None:
        is_requested = F.col("workflow").isin([run.workflow for run in collected_runs])
        landed = {kind: df.filter(is_requested) for kind, df in landed.items()}
    needs_reassignment = ((F.count("*") > 1) | F.isnull(F.min("channel"))).alias(
        "is_scattered"
    )
    channels = (
        get_distinct_runs(landed.values())
        .groupBy("workflow")
        .agg(F.min("channel").alias("channel"), needs_reassignment)
    )
    with staging(lake.spark) as stage:
        runs = stage(
            requests.join(channels, "workflow", "left").fillna(
                {"channel": "", "is_scattered": False}
            )
        )
        runs_to_reassign = runs.filter("is_scattered").select(*RUN)
        channel_overrides = (
            None if runs_to_reassign.isEmpty() else stage(runs_to_reassign)
        )

        def clean_requested(df: DataFrame, kind: RecordKind) -> DataFrame:
            """Clean the requested runs. Only workflows with multiple or null channels need the extra join."""
            cleaned = clean_stored(df, kind, runs.filter("NOT is_scattered"))
            if channel_overrides is None:
                return cleaned
            return cleaned.unionByName(
                clean(lookup(df.drop("channel"), channel_overrides, "workflow"), kind)
            )

        return publish_runs(lake, landed, runs, clean_requested)


def run_announced(lake: Lake, transform: Transform, completions: DataFrame) -> None:
    """Transform all unprocessed runs in `completions` as a single batch.

    A run's message is written last and acts as its commit marker. If the job stops before then, the retry
    overwrites the run's output, so it is neither published nor reported twice.
    """
    messages = get_message_table(lake)
    requests = run_requests(completions)
    if messages.exists():
        requests = requests.join(
            messages.folder.scan(messages.name), "correlation_id", "left_anti"
        )
    invalid_events = completions.filter(F.col("reason").isNotNull()).distinct()

    with staging(lake.spark) as stage:
        staged_requests, _ = run_in_parallel(
            lake.spark,
            lambda: stage(requests.withColumnRenamed("correlation_id", "workflow")),
            lambda: lake.keyed_table(INVALID_EVENTS, ["event_id"]).upsert(
                invalid_events
            ),
        )
        if messages.exists() and staged_requests.isEmpty():
            return
        outcomes = transform(staged_requests)

    messages.upsert(build_workflow_messages(outcomes))


def _summarize_finished_runs(lake: Lake) -> DataFrame:
    """Return each run's status, message and current published row counts."""
    counts = {
        f"{kind.name}_rows": F.count_if(F.col("kind") == kind.name) for kind in KINDS
    }
    by_run = read_warehouse_rows(lake).groupBy(
        F.col("workflow").alias("correlation_id")
    )
    published_counts = by_run.agg(
        *(count.alias(name) for name, count in counts.items())
    )
    finished_runs = (
        get_message_table(lake)
        .read()
        .join(published_counts, "correlation_id", "left")
        .fillna(0, list(counts))
    )
    return finished_runs.select("correlation_id", "status", *counts, "message")


def event_driven_run_workflow(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    input_dir: str | None = None,
    from_files: bool = False,
    batches: int = 1,
) -> DataFrame:
    """Publish and register the run of each completion event, or roll it back, and record a message either way.

    Input is read from the landed tables by default. With `from_files`, the event supplies the paths for input,
    reports and processed Parquet; `input_dir` does the same, using a directory in place of the bucket. Returns
    each run's status, message and final published row counts.
    """
    lake = Lake(spark, lake_dir)
    transform = partial(transform_landed_rows, lake, data_dir)
    if from_files or input_dir is not None:
        transform = partial(transform_requests, lake, store_at(spark, input_dir))
    completions = parse_completion_events(
        open_stream(lake, data_dir, "bus_events", batches=batches)
    )
    run_stream(lake, "workflow", completions, partial(run_announced, lake, transform))
    return _summarize_finished_runs(lake)


def event_driven_harvest(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    workflow: str | None = None,
) -> DataFrame:
    """Run the extract job, then consume its events to run the workflow on the landed files.

    The two stages share only those events and files, so events that other jobs write to the lake's
    outbox are processed too. Returns the same summary as `event_driven_run_workflow`.
    """
    lake = Lake(spark, lake_dir)
    land_runs(
        lake,
        ResponseArchive(spark, data_dir, workflow=workflow),
        read_table(spark, data_dir, "channel_runs", workflow),
    )
    transform = partial(transform_requests, lake, store_at(spark, lake.landing_dir))

    def process_batch(events: DataFrame) -> None:
        # Filter out events that a later extract retracted, since they remain in the directory.
        run_announced(
            lake,
            transform,
            parse_completion_events(
                events.join(read_outbox_events(lake), "event_id", "left_semi")
            ),
        )

    outbox = stream_folder(
        spark, lake.path(f"{EVENT_OUTBOX}/{EVENT_OUTBOX}"), SCHEMAS["bus_events"]
    )
    run_stream(lake, "outbox_workflow", outbox, process_batch)
    return _summarize_finished_runs(lake)
