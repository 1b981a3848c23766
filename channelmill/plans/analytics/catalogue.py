"""Reports on video performance by age and duration, channel upload cadence, and artist releases."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from channelmill.functions.columns import floor_div, safe_divide, decimal_sum
from channelmill.functions.times import (
    MICROS_PER_DAY,
    MICROS_PER_WEEK,
    micros_between,
    utc_date,
)
from channelmill.model import VIDEO
from channelmill.operators.cleaning import current_rows, get_histories
from channelmill.operators.frames import with_artists
from channelmill.operators.grains import aggregate_cube
from channelmill.operators.medians import aggregate_with_median
from channelmill.operators.sequences import build_ordered_groups, with_island_id
from channelmill.sources.tables import read_landed, read_table
from channelmill.workspace import materialize

# Video length bands and their inclusive upper bounds in seconds.
LENGTH_BANDS = {"unknown": 0, "short": 60, "medium": 600, "long": 3_600}


def length_band(seconds: Column) -> Column:
    duration = F.zeroifnull(seconds)
    return F.coalesce(
        *(
            F.when(duration <= max_seconds, band)
            for band, max_seconds in LENGTH_BANDS.items()
        ),
        F.lit("very_long"),
    )


def view_gain_by_age(
    spark: SparkSession, data_dir: str, oldest_weeks: int = 52
) -> DataFrame:
    """Measure how daily views decay with video age, using the gains between consecutive snapshots.

    Each interval is grouped by the video's age at the start of the interval, capped at `oldest_weeks`.
    """
    history = get_histories(read_landed(spark, data_dir, VIDEO), VIDEO)
    intervals = (
        history.with_previous(
            before=F.struct("ingested_at", "published_at", "view_count")
        )
        .rows.filter(F.col("view_count") >= F.col("before.view_count"))
        .select(
            "video_id",
            (
                F.col("view_count").cast("decimal(20,0)") - F.col("before.view_count")
            ).alias("gain"),
            micros_between("before.ingested_at", "ingested_at").alias("length"),
            micros_between("before.published_at", "before.ingested_at").alias("age"),
        )
        .filter("length > 0 AND age >= 0")
    )
    age_weeks = F.least(
        floor_div(F.col("age"), MICROS_PER_WEEK), F.lit(oldest_weeks)
    ).cast("int")
    return intervals.groupBy(age_weeks.alias("age_weeks")).agg(
        F.count("*").alias("interval_count"),
        F.count_distinct("video_id").alias("video_count"),
        F.sum("gain").try_cast("bigint").alias("views_gained"),
        (
            safe_divide(F.sum("gain"), decimal_sum(F.col("length"))) * MICROS_PER_DAY
        ).alias("views_per_day"),
    )


def engagement_by_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the views and likes of short and long videos within each channel.

    Hidden like counts are ingested as 0, so the like rate uses only videos where both counts are positive.
    """
    videos = materialize(
        current_rows(read_landed(spark, data_dir, VIDEO), VIDEO).select(
            "channel",
            length_band(F.col("total_seconds")).alias("length_band"),
            "view_count",
            "like_count",
        )
    )
    has_positive_counts = (F.col("view_count") > 0) & (F.col("like_count") > 0)
    likes, views = (
        decimal_sum(F.when(has_positive_counts, F.col(name)))
        for name in ("like_count", "view_count")
    )
    keys = ["channel", "length_band"]
    aggregates = [
        F.count("*").alias("video_count"),
        safe_divide(likes, views).alias("like_rate"),
    ]
    band_stats = aggregate_with_median(
        videos, keys, "view_count", "median_views", *aggregates
    )
    return band_stats.select(*keys, "video_count", "median_views", "like_rate")


def upload_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each channel's upload cadence: gaps between videos and its longest streak of active months."""
    videos = materialize(
        current_rows(read_landed(spark, data_dir, VIDEO), VIDEO).select(
            "channel", "video_id", "published_at"
        )
    )
    ordered_videos = build_ordered_groups(
        videos, ["channel"], ["published_at", "video_id"]
    )
    gaps = ordered_videos.with_previous(before=F.col("published_at")).rows.withColumn(
        "gap_days", micros_between("before", "published_at") / MICROS_PER_DAY
    )
    cadence = aggregate_with_median(
        gaps,
        ["channel"],
        "gap_days",
        "median_gap_days",
        F.count("*").alias("video_count"),
        F.min("published_at").alias("first_published_at"),
        F.max("published_at").alias("last_published_at"),
        F.max("gap_days").alias("longest_gap_days"),
    )
    publish_date = utc_date("published_at")
    active_months = videos.select(
        "channel", (F.year(publish_date) * 12 + F.month(publish_date)).alias("month")
    ).distinct()
    streaks = (
        with_island_id(active_months, ["channel"], F.col("month"))
        .groupBy("channel", "stretch")
        .count()
        .groupBy("channel")
        .agg(F.max("count").cast("int").alias("longest_month_streak"))
    )
    return cadence.join(streaks, "channel").select(
        "channel",
        "video_count",
        "first_published_at",
        "last_published_at",
        "median_gap_days",
        "longest_gap_days",
        "longest_month_streak",
    )


def artist_release_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total videos, views, likes and comments by artist and release year, with subtotals and a grand total."""
    videos = current_rows(read_landed(spark, data_dir, VIDEO), VIDEO)
    measures = {
        "video_count": F.lit(1),
        "view_sum": F.col("view_count"),
        "like_sum": F.col("like_count"),
        "comment_sum": F.col("comment_count"),
    }
    # Pre-aggregate by run so that the join and the cube's four grains process runs rather than individual videos.
    per_run = videos.groupBy(
        "workflow",
        F.year(utc_date("published_at")).cast("string").alias("release_year"),
    ).agg(*(decimal_sum(value).alias(name) for name, value in measures.items()))
    runs_with_artists = with_artists(
        per_run, read_table(spark, data_dir, "channel_runs")
    ).withColumn(
        "artist",
        F.coalesce(F.nullif("artist_name_slug", F.lit("")), F.lit("(unknown)")),
    )
    sums = {name: F.zeroifnull(F.sum(name)).try_cast("bigint") for name in measures}
    return aggregate_cube(
        runs_with_artists, {"artist": "artist", "year": "release_year"}, sums
    )
