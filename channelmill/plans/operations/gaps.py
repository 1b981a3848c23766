"""Detect and recover runs that should have started but did not."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from channelmill.functions.times import local_week_start
from channelmill.lake import Lake
from channelmill.model import RUN, SCHEDULE_ZONE
from channelmill.operators.events import (
    DEFAULT_BUCKET,
    build_completion_events,
    parse_completion_events,
    get_terminal_log_records,
)
from channelmill.operators.skew import lookup
from channelmill.plans.extract.harvest import (
    overwrite_outbox_events,
    read_outbox_events,
)
from channelmill.plans.operations.objects import summarize_run_folders
from channelmill.sources.tables import read_table
from channelmill.workspace import materialize

DEAD_LETTERS = "dead_letters"


def dead_letter_events(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Upsert invalid completion events in full into the dead-letter table, flagging those recovered by a valid event."""
    completions = parse_completion_events(read_table(spark, data_dir, "bus_events"))
    started_runs = (
        completions.filter("reason IS NULL")
        .select("correlation_id", F.lit(True).alias("started"))
        .distinct()
    )
    dead_letters = lookup(
        completions.filter("reason IS NOT NULL").distinct(),
        started_runs,
        "correlation_id",
        "left",
    )
    table = Lake(spark, lake_dir).keyed_table(DEAD_LETTERS, ["event_id"])
    table.upsert_changes(
        dead_letters.withColumn("recovered", F.col("started").isNotNull()).drop(
            "started"
        )
    )
    return table.read().select(
        "event_id", "event_time", "correlation_id", "reason", "recovered"
    )


def reannounce_lost_runs(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    bucket_name: str = DEFAULT_BUCKET,
) -> DataFrame:
    """Publish a new completion event for each run whose three files landed but which has no valid event.

    This avoids harvesting the run again. The run must be registered with an artist. Runs whose workflow has ended
    already received their event and are skipped, as are runs already in the lake's outbox. Returns the newly
    published runs with a `cause`: `no_event`, or the reason their latest event was invalid.
    """
    lake = Lake(spark, lake_dir)
    ended_runs = get_terminal_log_records(
        read_table(spark, data_dir, "run_logs")
    ).select(F.col("correlation_id").alias("workflow"))
    objects = read_table(spark, data_dir, "lake_objects").filter(
        F.col("bucket_name") == bucket_name
    )
    completions = parse_completion_events(
        read_table(spark, data_dir, "bus_events").unionByName(read_outbox_events(lake))
    )
    event_status = completions.groupBy(F.col("correlation_id").alias("workflow")).agg(
        F.bool_or(F.col("reason").isNull()).alias("is_announced"),
        F.max_by("reason", F.struct("event_time", "event_id")).alias("cause"),
    )
    unannounced_runs = materialize(
        read_table(spark, data_dir, "channel_runs")
        .filter(F.col("artist_name_slug") != "")
        .join(summarize_run_folders(objects).filter("missing_kinds = ''"), list(RUN))
        .join(event_status, "workflow", "left")
        .filter("is_announced IS NOT TRUE")
        .join(ended_runs, "workflow", "left_anti")
        .fillna({"cause": "no_event"})
    )
    overwrite_outbox_events(
        lake, unannounced_runs, build_completion_events(unannounced_runs, bucket_name)
    )
    return unannounced_runs.select(*RUN, "artist_name_slug", "last_modified", "cause")


def missed_weekly_runs(
    spark: SparkSession, data_dir: str, zone: str = SCHEDULE_ZONE
) -> DataFrame:
    """Find ranges of consecutive weeks, in the schedule's time zone, in which a channel's harvest never started.

    A channel is expected to run weekly from its own first run until the latest run of any channel.
    """
    runs = read_table(spark, data_dir, "channel_runs").withColumn(
        "week", local_week_start("started_at", zone)
    )
    next_run_week = F.lead("week").over(Window.partitionBy("channel").orderBy("week"))
    end_week_exclusive = runs.select(F.date_add(F.max("week"), 7)).scalar()
    return (
        runs.groupBy("channel", "week")
        .agg(F.max("started_at").alias("previous_run_at"))
        .withColumn("next_run_week", next_run_week)
        .withColumn("gap_end", F.coalesce("next_run_week", end_week_exclusive))
        .select(
            "channel",
            F.date_add("week", 7).alias("first_week"),
            F.date_sub("gap_end", 7).alias("last_week"),
            (F.date_diff("gap_end", "week") / 7 - 1).cast("int").alias("weeks_missed"),
            "previous_run_at",
            F.col("next_run_week").isNull().alias("ongoing"),
        )
        .filter("weeks_missed > 0")
    )
