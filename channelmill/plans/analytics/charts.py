"""Rankings of the most viewed and fastest growing videos."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from channelmill.functions.columns import safe_divide, decimal_sum
from channelmill.functions.times import utc_week
from channelmill.model import RUN, VIDEO
from channelmill.operators.cleaning import clean, current_rows, get_histories
from channelmill.operators.ranking import top_overall, top_per_group
from channelmill.operators.responses import TOP_VIDEOS, get_most_viewed
from channelmill.sources.tables import read_landed
from channelmill.workspace import materialize


def top_videos_per_run(
    spark: SparkSession, data_dir: str, places: int = TOP_VIDEOS
) -> DataFrame:
    """Rank the most viewed videos in each run and compute their share of the run's total views."""
    video_columns = ["video_id", "title", "view_count"]
    videos = materialize(
        clean(read_landed(spark, data_dir, VIDEO), VIDEO).select(*RUN, *video_columns)
    )
    run_totals = videos.groupBy(*RUN).agg(
        decimal_sum(F.col("view_count")).alias("run_views")
    )
    view_share = F.when(
        F.col("run_views") > 0, safe_divide(F.col("view_count"), F.col("run_views"))
    )
    ranked = get_most_viewed(videos, RUN, places)
    return ranked.join(run_totals, list(RUN)).select(
        *RUN, "video_rank", *video_columns, view_share.alias("view_share")
    )


def top_videos_overall(
    spark: SparkSession, data_dir: str, places: int = 100
) -> DataFrame:
    """Rank the top videos across all channels by their latest view count."""
    videos = current_rows(read_landed(spark, data_dir, VIDEO), VIDEO).filter(
        F.col("view_count").isNotNull()
    )
    ranked = top_overall(
        videos, [F.desc("view_count"), "video_id"], places, "video_rank"
    )
    return ranked.select("video_rank", "video_id", "channel", "title", "view_count")


def _previous_week_value(column: str) -> Column:
    """Return a field of the `before` struct if it is from the previous calendar week, otherwise null."""
    return F.when(
        F.date_diff("week_start", "before.week_start") == 7, F.col("before")[column]
    )


def weekly_trending_videos(
    spark: SparkSession, data_dir: str, places: int = 10
) -> DataFrame:
    """Rank each week's top videos by views gained, including their rank in the previous week."""
    landed = read_landed(spark, data_dir, VIDEO).withColumn(
        "week_start", utc_week("ingested_at")
    )
    weekly_gains = (
        get_histories(landed, VIDEO, last_in="week_start")
        .with_previous(before=F.struct("week_start", "view_count"))
        .rows.withColumn(
            "views_gained",
            F.try_subtract("view_count", _previous_week_value("view_count")),
        )
        .filter(F.col("views_gained").isNotNull())
    )
    ranked = top_per_group(
        weekly_gains,
        ["week_start"],
        [F.desc("views_gained"), "video_id"],
        places,
        "chart_rank",
    )
    prev_entry = F.lag(F.struct("week_start", "chart_rank")).over(
        Window.partitionBy("video_id").orderBy("week_start")
    )
    return ranked.withColumn("before", prev_entry).select(
        "week_start",
        "chart_rank",
        "video_id",
        "channel",
        "title",
        "views_gained",
        _previous_week_value("chart_rank").alias("previous_rank"),
    )
