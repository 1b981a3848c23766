"""Streaming monitors for data quality and view milestones of landed videos."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelmill.functions.columns import safe_divide, named_struct
from channelmill.lake import Lake
from channelmill.model import VIDEO
from channelmill.operators.cleaning import (
    has_required_columns,
    get_valid_rows,
    parse_published_at,
)
from channelmill.operators.quality import COMPLETENESS_THRESHOLD
from channelmill.streaming.runner import (
    with_optional_watermark,
    upsert_streaming_aggregate,
    open_stream,
)

QUALITY_WINDOWS = "quality_windows"
MILESTONE_TIMES = "milestone_times"

MILESTONES = [10**power for power in range(3, 10)]


def quality_monitor_stream(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    lateness: str | None = None,
) -> DataFrame:
    """Track video row completeness per channel over two-week sliding windows, and flag windows below 90%."""
    lake = Lake(spark, lake_dir)
    landed = open_stream(
        lake, data_dir, "landed_videos", ["channel", "ingested_at", *VIDEO.required]
    )
    videos = parse_published_at(
        with_optional_watermark(landed, "ingested_at", lateness)
    )
    # Windows align to the Unix epoch, a Thursday; the four-day offset makes them start on Mondays.
    sliding_window = F.window("ingested_at", "14 days", "7 days", startTime="4 days")
    completeness = safe_divide(F.col("usable_rows"), F.col("row_count"))
    window_metrics = (
        videos.groupBy("channel", sliding_window)
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(has_required_columns(VIDEO)).alias("usable_rows"),
        )
        .select(
            "channel",
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "row_count",
            "usable_rows",
            completeness.alias("completeness"),
            (completeness < COMPLETENESS_THRESHOLD).alias("breached"),
        )
    )
    return upsert_streaming_aggregate(
        lake,
        lake.keyed_table(QUALITY_WINDOWS, ["channel", "window_start"]),
        window_metrics,
    )


def view_milestones_stream(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Report when a video reaches each power-of-ten view milestone, excluding those already met when first seen.

    The state is eight minimum timestamps per video, so late rows correct the result and duplicates have no effect.
    """
    lake = Lake(spark, lake_dir)
    landed = open_stream(
        lake, data_dir, "landed_videos", ["view_count", "ingested_at", *VIDEO.required]
    )
    videos = get_valid_rows(landed, VIDEO).filter(F.col("view_count").isNotNull())
    milestone_times = videos.groupBy("video_id").agg(
        F.min("ingested_at").alias("first_seen_at"),
        *(
            F.min(F.when(F.col("view_count") >= n, F.col("ingested_at"))).alias(
                f"past_{n}"
            )
            for n in MILESTONES
        ),
    )
    milestones = [
        named_struct(milestone=F.lit(n).cast("bigint"), reached_at=f"past_{n}")
        for n in MILESTONES
    ]
    return (
        upsert_streaming_aggregate(
            lake, lake.keyed_table(MILESTONE_TIMES, ["video_id"]), milestone_times
        )
        .select("video_id", "first_seen_at", F.inline(F.array(*milestones)))
        .filter("reached_at > first_seen_at")
        .select("video_id", "milestone", "first_seen_at", "reached_at")
    )
