"""Reports on commenter activity and audience overlap between channels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelmill.functions.columns import floor_div, total
from channelmill.functions.times import MICROS_PER_SECOND, micros_between
from channelmill.lake import Lake
from channelmill.model import COMMENT, VIDEO
from channelmill.operators.centrality import rank_members
from channelmill.operators.cleaning import current_rows
from channelmill.operators.cooccurrence import count_cooccurrences
from channelmill.operators.frames import with_artists
from channelmill.operators.ranking import top_per_group
from channelmill.operators.skew import lookup
from channelmill.sources.tables import read_landed, read_table
from channelmill.workspace import materialize

COMMENT_REPORT = "comment_report"

_AUTHOR_COL = "author_display_name"


def _load_comments_with_author(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load comments deduplicated across runs, excluding those with a null author."""
    return current_rows(read_landed(spark, data_dir, COMMENT), COMMENT).filter(
        F.col(_AUTHOR_COL).isNotNull()
    )


def _load_channel_commenters(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        _load_comments_with_author(spark, data_dir)
        .select("channel", _AUTHOR_COL)
        .distinct()
    )


def top_commenters(spark: SparkSession, data_dir: str, places: int = 10) -> DataFrame:
    """Rank each channel's most liked comment authors."""
    by_author = _load_comments_with_author(spark, data_dir).groupBy(
        "channel", _AUTHOR_COL
    )
    author_stats = by_author.agg(
        F.count("*").alias("comment_count"),
        F.count_distinct("video_id").alias("video_count"),
        total("like_count").alias("like_sum"),
        F.max("published_at").alias("last_comment_at"),
    )
    order_by = [F.desc("like_sum"), F.desc("comment_count"), _AUTHOR_COL]
    ranked_df = top_per_group(
        author_stats, ["channel"], order_by, places, "author_rank"
    )
    return ranked_df.select("channel", "author_rank", *author_stats.columns[1:])


def audience_overlap(
    spark: SparkSession, data_dir: str, min_authors: int = 1
) -> DataFrame:
    """Compute the shared commenter count and Jaccard index for pairs of channels."""
    return count_cooccurrences(
        _load_channel_commenters(spark, data_dir), _AUTHOR_COL, "channel", min_authors
    ).selectExpr(
        "a AS channel_a",
        "b AS channel_b",
        "shared AS shared_authors",
        "size_a AS authors_a",
        "size_b AS authors_b",
        "shared / (size_a + size_b - shared) AS jaccard",
    )


def channel_influence_rank(
    spark: SparkSession, data_dir: str, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Score each channel's centrality with PageRank, weighting edges by shared commenters."""
    return rank_members(
        _load_channel_commenters(spark, data_dir),
        _AUTHOR_COL,
        "channel",
        iterations,
        damping,
    )


def comment_report_table(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build the reporting table of comments with their video, artist, and delay after the video's release."""
    comments = current_rows(read_landed(spark, data_dir, COMMENT), COMMENT)
    videos = current_rows(read_landed(spark, data_dir, VIDEO), VIDEO).selectExpr(
        "video_id",
        "title AS video_title",
        "view_count AS video_views",
        "published_at AS released_at",
    )
    comments_with_artists = with_artists(
        comments, read_table(spark, data_dir, "channel_runs")
    )
    report = lookup(comments_with_artists, videos, "video_id", "left").select(
        "comment_id",
        "artist_name_slug",
        "video_id",
        "video_title",
        "video_views",
        _AUTHOR_COL,
        "text_display",
        "like_count",
        F.col("published_at").alias("commented_at"),
        floor_div(
            micros_between("released_at", "published_at"), MICROS_PER_SECOND
        ).alias("delay_seconds"),
    )
    return Lake(spark, lake_dir).replace_table(COMMENT_REPORT, report)
