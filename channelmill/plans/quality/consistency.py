"""Consistency checks across record kinds within a run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelmill.functions.columns import total
from channelmill.functions.times import parse_time
from channelmill.model import CHANNEL, COMMENT, RUN, VIDEO
from channelmill.operators.cleaning import clean
from channelmill.operators.responses import TOP_VIDEOS, get_most_viewed
from channelmill.operators.skew import lookup
from channelmill.sources.tables import read_landed


def orphan_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find processed comments with no matching processed video in the same run, with the reason for each."""
    comments = clean(read_landed(spark, data_dir, COMMENT), COMMENT)
    videos = read_landed(spark, data_dir, VIDEO).filter(F.col("video_id").isNotNull())
    run_videos = videos.groupBy(*RUN, "video_id").agg(
        F.bool_or(parse_time("published_at").isNotNull()).alias("is_kept")
    )
    known_videos = (
        videos.select("video_id").distinct().withColumn("is_known", F.lit(True))
    )
    orphans = lookup(comments, run_videos, [*RUN, "video_id"], "left").filter(
        "is_kept IS NOT TRUE"
    )
    reason = (
        F.when(F.col("video_id").isNull(), "no_video_id")
        .when(F.col("is_kept").isNotNull(), "video_dropped")
        .when(F.col("is_known"), "other_run")
        .otherwise("unknown_video")
    )
    return lookup(orphans, known_videos, "video_id", "left").select(
        *RUN, "comment_id", "video_id", reason.alias("reason")
    )


def channel_total_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each channel's declared video and view totals with the totals extracted in the same run."""
    declared_totals = clean(
        read_landed(spark, data_dir, CHANNEL).filter("channel_id = channel"), CHANNEL
    )
    extracted_totals = (
        clean(read_landed(spark, data_dir, VIDEO), VIDEO)
        .groupBy(*RUN)
        .agg(F.count("*").alias("videos"), total("view_count").alias("views"))
    )
    extracted_videos = F.zeroifnull("videos")
    extracted_views = F.when(extracted_videos > 0, F.col("views")).otherwise(0)
    missing_videos = F.try_subtract("video_count", extracted_videos)
    missing_views = F.try_subtract("total_views", extracted_views)
    return declared_totals.join(extracted_totals, list(RUN), "left").select(
        *RUN,
        F.col("video_count").alias("declared_videos"),
        extracted_videos.alias("harvested_videos"),
        missing_videos.alias("missing_videos"),
        F.col("total_views").alias("declared_views"),
        extracted_views.alias("harvested_views"),
        missing_views.alias("missing_views"),
        (missing_videos.eqNullSafe(0) & missing_views.eqNullSafe(0)).alias("matches"),
    )


def top_video_comment_coverage(
    spark: SparkSession, data_dir: str, top_videos: int = TOP_VIDEOS
) -> DataFrame:
    """Count each run's comments on its most viewed videos and on other videos, and its top videos with no comments."""
    videos = clean(read_landed(spark, data_dir, VIDEO), VIDEO)
    most_viewed = get_most_viewed(videos, RUN, top_videos).select(
        *RUN, "video_id", "video_rank"
    )
    comment_counts = (
        clean(read_landed(spark, data_dir, COMMENT), COMMENT)
        .groupBy(*RUN, "video_id")
        .count()
    )
    is_top = F.col("video_rank").isNotNull()
    return (
        most_viewed.join(comment_counts, [*RUN, "video_id"], "full")
        .groupBy(*RUN)
        .agg(
            F.count_if(is_top).alias("top_videos"),
            F.count_if(F.col("count").isNull()).alias("uncovered_videos"),
            total(F.when(is_top, F.col("count"))).alias("comments_on_top"),
            total(F.when(~is_top, F.col("count"))).alias("comments_elsewhere"),
        )
        .filter("top_videos > 0")
    )
