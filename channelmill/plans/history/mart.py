"""Weekly channel data mart for dashboards, refreshed incrementally as runs arrive in any order."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from channelmill.functions.columns import total
from channelmill.functions.times import utc_week
from channelmill.lake import Lake
from channelmill.model import CHANNEL, COMMENT, VIDEO, RecordKind
from channelmill.operators.cleaning import CROSS_RUN_ORDER, get_valid_rows
from channelmill.operators.frames import (
    get_distinct_runs,
    union_kinds,
    union_all,
    build_workflow_batch_filters,
)
from channelmill.operators.gathering import apply_by_record
from channelmill.operators.ranking import latest_per_key
from channelmill.operators.skew import lookup
from channelmill.sources.tables import read_all_landed
from channelmill.workspace import staging

MART_TABLE = "weekly_channel_mart"
OBSERVATIONS_TABLE = "weekly_sightings"

_RECORD_KEY = ["channel", "kind", "record_id"]
# The only measure column the mart needs from each record kind.
_MEASURE_COLUMNS = {
    CHANNEL: "subscriber_count",
    VIDEO: "view_count",
    COMMENT: "author_display_name",
}


def _build_observations(landed: Mapping[RecordKind, DataFrame]) -> DataFrame:
    def select_observations(kind: RecordKind) -> DataFrame:
        record_id = F.col(kind.id_column).alias("record_id")
        week = utc_week("ingested_at").alias("week_start")
        valid_rows = get_valid_rows(landed[kind], kind).filter(
            F.col("published_at").isNotNull()
        )
        return valid_rows.select(
            "channel", record_id, week, *CROSS_RUN_ORDER, _MEASURE_COLUMNS[kind]
        )

    return union_kinds({kind: select_observations(kind) for kind in landed})


def _get_latest_per_week(sightings: DataFrame, share: list[str]) -> DataFrame:
    """Return the latest observation per record and week, dropping the ordering columns."""
    return latest_per_key(
        sightings, [*share, *_RECORD_KEY, "week_start"], CROSS_RUN_ORDER
    ).drop(*CROSS_RUN_ORDER)


def _aggregate_weekly_metrics(observations: DataFrame) -> DataFrame:
    """Aggregate metrics per channel and week.

    Expects one row per record and week, so each window partition is bounded by the number of weeks.
    """

    def is_kind(kind: RecordKind) -> Column:
        return F.col("kind") == kind.name

    record_window = Window.partitionBy(*_RECORD_KEY).orderBy("week_start")
    views_gained = F.try_subtract("view_count", F.lag("view_count").over(record_window))
    records = observations.withColumns(
        {"is_new": F.row_number().over(record_window) == 1, "gained": views_gained}
    )
    by_author = observations.filter(F.col("author_display_name").isNotNull()).groupBy(
        "channel", "author_display_name"
    )
    new_commenters = by_author.agg(
        F.min("week_start").alias("week_start"), F.lit(True).alias("is_newcomer")
    )
    is_own_channel = is_kind(CHANNEL) & (F.col("record_id") == F.col("channel"))
    return (
        union_all([records, new_commenters])
        .groupBy("channel", "week_start")
        .agg(
            F.max(F.when(is_own_channel, F.col("subscriber_count"))).alias(
                "subscriber_count"
            ),
            F.count_if(is_kind(VIDEO)).alias("video_count"),
            total("gained").alias("views_gained"),
            F.count_if(is_kind(VIDEO) & F.col("is_new")).alias("new_videos"),
            F.count_if(is_kind(COMMENT) & F.col("is_new")).alias("new_comments"),
            F.count("is_newcomer").alias("new_commenters"),
        )
    )


def refresh_mart(lake: Lake, batch: Mapping[RecordKind, DataFrame]) -> None:
    """Ingest a batch of complete runs and recompute the weekly metrics for the affected channels only.

    A late-arriving run changes what counts as new in all later weeks, so the columns needed to recompute this are
    stored per run. Reprocessing a run overwrites its stored rows. The mart is updated in a single commit and then
    registered in the catalog.
    """
    observations = lake.run_tables(OBSERVATIONS_TABLE)
    mart = lake.run_tables(MART_TABLE, ["channel"])
    with staging(lake.spark) as stage:
        runs = stage(get_distinct_runs(batch.values()))
        observations.publish(
            runs,
            {
                OBSERVATIONS_TABLE: _build_observations(batch).sortWithinPartitions(
                    "channel"
                )
            },
        )
        affected_rows = lookup(
            observations.read(OBSERVATIONS_TABLE),
            runs.select("channel").distinct(),
            "channel",
            "left_semi",
        )
        weekly_observations = stage(
            apply_by_record(affected_rows, "record_id", _get_latest_per_week)
        )
        mart.publish(runs, {MART_TABLE: _aggregate_weekly_metrics(weekly_observations)})
    lake.catalog.register(mart.folder)


def weekly_channel_mart(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Maintain weekly channel metrics: subscribers, videos, views gained, and new videos, comments and authors.

    Uses the latest row per record and week among rows with an ID and a valid timestamp. Batches are not split
    chronologically, so runs arrive out of order. The first batch is replayed at the end to simulate a retry,
    which has no effect because the refresh is idempotent.
    """
    lake = Lake(spark, lake_dir)
    landed = read_all_landed(spark, data_dir)
    batch_filters = build_workflow_batch_filters(
        get_distinct_runs(landed.values()), batches
    )
    for batch_filter in [*batch_filters, batch_filters[0]]:
        refresh_mart(
            lake, {kind: df.filter(batch_filter) for kind, df in landed.items()}
        )
    return lake.catalog.table(MART_TABLE)
