"""Upsert batches of runs into tables holding the latest state of each video and comment.

Existing and incoming rows are aligned to the same schema and merged by aggregation. All aggregates are
order-independent, so late and replayed batches are safe. Only the keys in the batch are written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from channelmill.lake import Lake
from channelmill.model import COMMENT, VIDEO, RecordKind
from channelmill.operators.cleaning import get_valid_rows
from channelmill.operators.frames import union_all, build_workflow_batch_filters
from channelmill.operators.skew import lookup
from channelmill.sinks.deliveries import compute_fingerprints
from channelmill.sinks.keyed import KeyedTable
from channelmill.sources.tables import read_landed

CURRENT_VIDEOS = "current_videos"
MERGED_RUNS = "merged_runs"
SHOWN_VIDEOS = "shown_videos"
COMMENT_ARCHIVE = "comment_archive"

_RECENCY_COLUMNS = ("last_seen_at", "workflow", "published_at", "line_no")
_SEEN_AT_COLUMNS = ("first_seen_at", "last_seen_at")


def _build_observations(landed: DataFrame, kind: RecordKind) -> DataFrame:
    valid_rows = get_valid_rows(landed, kind).withColumnRenamed(
        "ingested_at", "last_seen_at"
    )
    return valid_rows.withColumn("first_seen_at", F.col("last_seen_at"))


def _build_merged_rows(
    table: KeyedTable, batch: DataFrame, observations: DataFrame, **aggregates: Column
) -> DataFrame:
    """Build one merged row per key in `batch`, with the latest values, earliest `first_seen_at` and `aggregates`."""
    # `is_fresh` breaks ties between versions of the same line: the incoming version is treated as a correction.
    combined = union_all(
        [
            observations.withColumn("is_fresh", F.lit(True)),
            *([table.read(batch)] if table.exists() else []),
        ]
    )
    aggregates["first_seen_at"] = F.min("first_seen_at")
    value_columns = [
        name
        for name in combined.columns
        if name not in (*table.key, *_RECENCY_COLUMNS, "is_fresh", *aggregates)
    ]
    latest_record = F.max(
        F.struct(*_RECENCY_COLUMNS, "is_fresh", *value_columns)
    ).alias("newest")
    return (
        combined.groupBy(*table.key)
        .agg(latest_record, *(expr.alias(name) for name, expr in aggregates.items()))
        .select(*table.key, "newest.*", *aggregates)
        .drop("is_fresh")
    )


def merge_videos(table: KeyedTable, batch: DataFrame) -> None:
    """Upsert the landed video rows from a batch of complete workflows.

    The run count is the only aggregate that is not idempotent, so the same commit records each merged workflow's
    checksum and video IDs. A replayed workflow is skipped if unchanged. A changed workflow is merged again, but
    increments `runs_seen` only for videos it did not previously contain.
    """
    fingerprints = compute_fingerprints(batch, ["workflow"])
    is_initial_load = not table.exists()
    with table.changing() as txn:
        txn.append(
            MERGED_RUNS,
            (
                fingerprints
                if is_initial_load
                else fingerprints.subtract(table.folder.read(MERGED_RUNS))
            ),
        )
        workflows = txn.written(MERGED_RUNS).select("workflow")
        if not is_initial_load and workflows.isEmpty():
            return
        batch = lookup(batch, workflows, "workflow", "left_semi")
        observations = _build_observations(batch, VIDEO)
        video_runs = observations.select("video_id", "workflow").distinct()
        if (
            not is_initial_load
            and not workflows.join(
                table.folder.read(MERGED_RUNS), "workflow", "left_semi"
            ).isEmpty()
        ):
            video_runs = video_runs.subtract(table.folder.read(SHOWN_VIDEOS))
        txn.append(SHOWN_VIDEOS, video_runs)
        new_runs = txn.written(SHOWN_VIDEOS).withColumn("runs_seen", F.lit(1))
        txn.append(
            table.name,
            _build_merged_rows(
                table,
                batch,
                union_all([observations, new_runs]),
                runs_seen=F.sum("runs_seen"),
            ),
        )


def merge_comments(table: KeyedTable, batch: DataFrame) -> None:
    """Upsert any batch of landed comments. `known_text` stores one observed text, which is enough to detect edits."""
    observations = _build_observations(batch, COMMENT).withColumns(
        {
            "peak_like_count": F.col("like_count"),
            "known_text": F.col("text_display"),
            "edited": F.lit(False),
        }
    )
    aggregates = {
        "peak_like_count": F.max("peak_like_count"),
        "known_text": F.min("known_text"),
        "edited": F.bool_or("edited")
        | ~F.min("known_text").eqNullSafe(F.max("known_text")),
    }
    with table.changing() as txn:
        txn.append(
            table.name, _build_merged_rows(table, batch, observations, **aggregates)
        )


def upsert_current_videos(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Upsert the weekly snapshots into a table holding the latest state of every video.

    Batches are not split chronologically, so runs arrive out of order. The first batch is replayed at the end
    to simulate a retry, which has no effect because the merge is idempotent.
    """
    table = Lake(spark, lake_dir).keyed_table(CURRENT_VIDEOS, ["video_id"])
    landed = read_landed(spark, data_dir, VIDEO)
    batch_filters = build_workflow_batch_filters(landed, batches)
    for batch_filter in [*batch_filters, batch_filters[0]]:
        merge_videos(table, landed.filter(batch_filter))
    value_columns = [name for name in VIDEO.fields if name != "video_id"]
    return table.read().select(
        "video_id",
        "channel",
        "workflow",
        *value_columns,
        *_SEEN_AT_COLUMNS,
        "runs_seen",
    )


def upsert_comment_archive(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Upsert each run's top comments into a persistent archive that tracks their likes and edits."""
    table = Lake(spark, lake_dir).keyed_table(COMMENT_ARCHIVE, ["comment_id"])
    landed = read_landed(spark, data_dir, COMMENT)
    for batch_filter in build_workflow_batch_filters(landed, batches):
        merge_comments(table, landed.filter(batch_filter))
    value_columns = [name for name in COMMENT.fields if name != "comment_id"]
    return table.read().select(
        "comment_id", *value_columns, "peak_like_count", "edited", *_SEEN_AT_COLUMNS
    )
