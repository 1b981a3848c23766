"""Tag analytics: usage, video performance, co-occurrence and communities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelmill.functions.columns import total
from channelmill.functions.text import tag_set
from channelmill.model import VIDEO
from channelmill.operators.cleaning import current_rows
from channelmill.operators.components import connected_components
from channelmill.operators.cooccurrence import count_cooccurrences
from channelmill.operators.medians import aggregate_with_median
from channelmill.operators.skew import lookup
from channelmill.sources.tables import read_landed
from channelmill.workspace import materialize

MIN_SHARED_VIDEOS = 3


def _load_tag_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct tag sets of current videos with an ID and a video count. Channels often reuse tag sets."""
    videos = current_rows(read_landed(spark, data_dir, VIDEO), VIDEO)
    tag_sets = videos.groupBy(F.sort_array(tag_set("tags")).alias("tags")).agg(
        F.count("*").alias("videos")
    )
    return materialize(tag_sets.withColumn("set_no", F.monotonically_increasing_id()))


def _count_tag_cooccurrences(tag_sets: DataFrame, min_videos: int) -> DataFrame:
    return count_cooccurrences(
        tag_sets.withColumn("tag", F.explode("tags")),
        "set_no",
        "tag",
        min_videos,
        copies="videos",
    )


def tag_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tag's video and channel counts, total and median views, and most viewed video."""
    videos = current_rows(read_landed(spark, data_dir, VIDEO), VIDEO)
    video_tags = materialize(
        videos.select(
            "video_id", "channel", "view_count", tag_set("tags").alias("tags")
        )
    )
    # Bitwise NOT reverses the sort order of the counts and, unlike negation, cannot overflow.
    most_viewed_first = F.struct(
        F.col("view_count").isNull(), F.bitwise_not("view_count"), "video_id"
    )
    tag_metrics = aggregate_with_median(
        video_tags.withColumn("tag", F.explode("tags")),
        ["tag"],
        "view_count",
        "median_views",
        F.count("*").alias("video_count"),
        F.count_distinct("channel").alias("channel_count"),
        total("view_count").alias("view_sum"),
        F.min(most_viewed_first)["video_id"].alias("top_video_id"),
    )
    return tag_metrics.select(
        "tag",
        "video_count",
        "channel_count",
        "view_sum",
        "median_views",
        "top_video_id",
    )


def tag_pairs(
    spark: SparkSession, data_dir: str, min_videos: int = MIN_SHARED_VIDEOS
) -> DataFrame:
    """Find co-occurring tag pairs and their `lift`: the ratio of observed co-occurrence to that expected by chance."""
    tag_sets = _load_tag_sets(spark, data_dir)
    tagged_video_count = (
        tag_sets.filter(F.size("tags") > 0).select(F.sum("videos")).scalar()
    )
    return _count_tag_cooccurrences(tag_sets, min_videos).select(
        F.col("a").alias("tag_a"),
        F.col("b").alias("tag_b"),
        F.col("shared").alias("videos_both"),
        F.col("size_a").alias("videos_a"),
        F.col("size_b").alias("videos_b"),
        (
            F.col("shared").cast("double")
            * tagged_video_count
            / F.expr("double(size_a) * size_b")
        ).alias("lift"),
    )


def tag_communities(
    spark: SparkSession, data_dir: str, min_videos: int = MIN_SHARED_VIDEOS
) -> DataFrame:
    """Group tags into communities, each labeled with its lexicographically smallest tag.

    An edge connects two tags that share at least `min_videos` videos and have a Jaccard similarity of at
    least 0.1. Each connected component is a community.
    """
    pairs = _count_tag_cooccurrences(_load_tag_sets(spark, data_dir), min_videos)
    edges = materialize(
        pairs.filter("10 * shared >= size_a + size_b - shared").selectExpr(
            "a AS low", "b AS high"
        )
    )
    components = connected_components(edges).toDF("tag", "community")
    community_sizes = components.groupBy("community").agg(
        F.count("*").alias("community_size")
    )
    edge_endpoints = edges.select(F.explode(F.array("low", "high")).alias("tag"))
    return (
        lookup(components, community_sizes, "community")
        .join(
            edge_endpoints.groupBy("tag").agg(F.count("*").alias("link_count")), "tag"
        )
        .select("tag", "community", "community_size", "link_count")
    )
