"""Approximate aggregations using fixed-size sketches that are built per task and merged losslessly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelmill.functions.text import tag_set
from channelmill.functions.times import utc_date, utc_week
from channelmill.lake import Lake
from channelmill.model import COMMENT, VIDEO
from channelmill.operators.cleaning import current_rows
from channelmill.operators.grains import aggregate_cube
from channelmill.sources.tables import read_landed

COMMENTER_SKETCHES = "commenter_sketches"

# HyperLogLog with 2^14 registers: at most 16 KB, with a standard error of 0.8%.
_HLL_PRECISION = 14
# A KLL sketch of this size has a rank error below 0.04% and preserves the full 64-bit precision of values.
_KLL_SIZE = 8_192
# A frequent-items sketch that tracks this many tags overcounts by at most 0.022% of total tag occurrences.
_MAX_TRACKED_TAGS = 12_000
# Midpoint of two frequency thresholds: tags at or above 0.2% must be reported, and tags below 0.1% must not.
_MIN_REPORTED_SHARE = 0.0015
# At most this many tags can each account for 0.1% of occurrences.
_MAX_REPORTED_TAGS = 1_000


def approx_distinct_commenters(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Estimate distinct comment authors per channel and week, per channel, per week and overall.

    One sketch is stored per channel and week. Coarser grains are computed solely by merging those sketches.
    """
    comments = read_landed(spark, data_dir, COMMENT).filter(
        F.col("author_display_name").isNotNull()
    )
    table = Lake(spark, lake_dir).keyed_table(
        COMMENTER_SKETCHES, ["channel", "week_start"]
    )
    # Hash the names first because the sketch ignores empty strings.
    table.upsert(
        comments.groupBy(
            "channel", utc_week("ingested_at").cast("string").alias("week_start")
        ).agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg(F.xxhash64("author_display_name"), _HLL_PRECISION).alias(
                "sketch"
            ),
        )
    )
    measures = {
        "row_count": F.sum("row_count"),
        "authors": F.hll_sketch_estimate(F.hll_union_agg("sketch")),
    }
    return aggregate_cube(
        table.read(), {"channel": "channel", "week": "week_start"}, measures
    )


def approx_view_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 view counts per release year, as a benchmark for individual videos."""
    videos = current_rows(read_landed(spark, data_dir, VIDEO), VIDEO).filter(
        F.col("view_count").isNotNull()
    )
    yearly_sketches = videos.groupBy(
        F.year(utc_date("published_at")).alias("release_year")
    ).agg(
        F.count("*").alias("video_count"),
        F.kll_sketch_agg_bigint("view_count", _KLL_SIZE).alias("sketch"),
    )
    quantiles = [
        F.kll_sketch_get_quantile_bigint("sketch", F.lit(p / 100)).alias(f"p{p}")
        for p in (50, 90, 99)
    ]
    return yearly_sketches.select("release_year", "video_count", *quantiles)


def approx_frequent_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tags with at least 0.2% of a week's tag occurrences, with count error within 0.05% of the weekly total.

    Only sketches are shuffled, so the cost does not grow with the number of rare tags.
    """
    videos = read_landed(spark, data_dir, VIDEO).withColumn(
        "week_start", utc_week("ingested_at")
    )
    top_tags = F.call_function(
        "approx_top_k",
        F.col("tag"),
        F.lit(_MAX_REPORTED_TAGS),
        F.lit(_MAX_TRACKED_TAGS),
    )
    return (
        videos.select("week_start", F.explode(tag_set("tags")).alias("tag"))
        .groupBy("week_start")
        .agg(F.count("*").alias("total_uses"), top_tags.alias("top"))
        .select(
            "week_start", F.inline("top").alias("tag", "estimated_uses"), "total_uses"
        )
        .filter(F.col("estimated_uses") >= F.col("total_uses") * _MIN_REPORTED_SHARE)
    )
