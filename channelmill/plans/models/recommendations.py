"""Recommend channels to comment authors using item-based collaborative filtering on shared authors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelmill.functions.columns import named_struct
from channelmill.lake import Lake
from channelmill.model import COMMENT
from channelmill.operators.cleaning import parse_published_at
from channelmill.operators.cooccurrence import count_cooccurrences
from channelmill.operators.frames import union_all
from channelmill.operators.ranking import top_per_group
from channelmill.operators.sequences import build_ordered_groups
from channelmill.operators.skew import lookup
from channelmill.plans.models.evaluation import report_evaluation
from channelmill.sources.tables import read_landed
from channelmill.workspace import materialize

MODEL = "channel_recommendations"

# An author needs this many channels before the last of them is held out.
_MIN_LINKS_TO_HOLD_OUT = 3


def _build_interactions(landed: DataFrame) -> DataFrame:
    """Return each author's channels with their chronological `step` and the training `steps_since` then.

    The holdout channel follows the last training channel, so its `steps_since` is negative.
    """
    first_comments = materialize(
        parse_published_at(landed)
        .filter("author_display_name IS NOT NULL AND published_at IS NOT NULL")
        .groupBy(F.col("author_display_name").alias("author"), "channel")
        .agg(F.min("published_at").alias("since"))
    )
    interactions = (
        build_ordered_groups(first_comments, ["author"], ["since", "channel"])
        .with_running_total(step=F.lit(1))
        .rows
    )
    training_count = F.col("count") - (F.col("count") >= _MIN_LINKS_TO_HOLD_OUT).cast(
        "int"
    )
    with_counts = lookup(
        interactions, first_comments.groupBy("author").count(), "author"
    )
    return materialize(
        with_counts.select(
            "author",
            "channel",
            "step",
            (training_count - F.col("step")).alias("steps_since"),
        )
    )


def _rank_by_popularity(training: DataFrame) -> DataFrame:
    """Return each channel's number of `authors` and its global rank (`place`) by that number."""
    channels = training.groupBy("channel").agg(
        F.count("*").alias("authors"), (-F.count("*")).alias("fewer")
    )
    ordered_channels = build_ordered_groups(
        materialize(channels.withColumn("chart", F.lit(0))),
        ["chart"],
        ["fewer", "channel"],
    )
    return materialize(
        ordered_channels.with_running_total(place=F.lit(1)).rows.select(
            "channel", "authors", "place"
        )
    )


def _find_similar_channels(training: DataFrame, popularity: DataFrame) -> DataFrame:
    """Return the channels similar to each `source` channel, with their similarity rank (`nearness`).

    `similarity` is the cosine similarity of the two author sets, so every shared author counts. Only channels that
    share an author are paired. The cost per author is quadratic in their channel count and is tiled across tasks.
    """
    both_directions = F.array(
        named_struct(source="a", channel="b"), named_struct(source="b", channel="a")
    )
    pairs = count_cooccurrences(training, "author", "channel").select(
        F.inline(both_directions),
        F.expr("shared / sqrt(size_a * double(size_b)) AS similarity"),
    )
    similarities = materialize(lookup(pairs, popularity.drop("authors"), "channel"))
    ordered_neighbours = build_ordered_groups(
        similarities.withColumn("less", -F.col("similarity")),
        ["source"],
        ["less", "place"],
    )
    return materialize(ordered_neighbours.with_running_total(nearness=F.lit(1)).rows)


def _generate_candidates(training: DataFrame, suggestions: int) -> DataFrame:
    """Return each author's candidate channels with their `similarity` and popularity rank (`place`).

    For an author with n channels, take the top n + `suggestions` entries from the popularity ranking and
    from each of the n similarity rankings. No lower-ranked channel could be recommended.
    """
    popularity = _rank_by_popularity(training)
    max_popularity_rank = F.col("step") + suggestions
    popularity_ranks = F.sequence(
        F.when(F.col("step") == 1, F.col("step")).otherwise(max_popularity_rank),
        max_popularity_rank,
    )
    popularity_keys = training.select(
        "author", F.explode(popularity_ranks).alias("depth")
    )
    neighbours = _find_similar_channels(training, popularity)
    neighbour_counts = neighbours.groupBy(F.col("source").alias("channel")).count()
    max_neighbour_rank = F.least(
        F.col("step") + F.col("steps_since") + suggestions, "count"
    )
    neighbour_keys = lookup(training, neighbour_counts, "channel").select(
        "author",
        F.col("channel").alias("source"),
        F.explode(F.sequence(F.lit(1), max_neighbour_rank)).alias("nearness"),
    )
    candidate_sources = [
        lookup(neighbour_keys, neighbours, ["source", "nearness"]),
        lookup(
            popularity_keys.withColumnRenamed("depth", "place"), popularity, "place"
        ),
        training,
    ]
    return (
        union_all(candidate_sources)
        .groupBy("author", "channel")
        .agg(
            F.max("similarity").alias("similarity"),
            F.min("place").alias("place"),
            F.count("step").alias("own"),
        )
        .filter("own = 0")
    )


def recommend_channels(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    suggestions: int = 3,
) -> DataFrame:
    """Recommend new channels to each comment author, by highest similarity to any of theirs, then by popularity.

    The latest channel of each author with three or more is held out. The number of holdout hits is
    reported alongside that of a popularity-only baseline.
    """
    interactions = _build_interactions(read_landed(spark, data_dir, COMMENT))
    holdout = interactions.filter("steps_since < 0")
    candidates = materialize(
        _generate_candidates(interactions.filter("steps_since >= 0"), suggestions)
    )
    rank_order = [F.desc_nulls_last("similarity"), "place"]
    recommendations = materialize(
        top_per_group(
            candidates, ["author"], rank_order, suggestions, "suggestion_rank"
        )
    )
    baseline = top_per_group(
        candidates, ["author"], ["place"], suggestions, "popular_rank"
    )

    join_keys = ["author", "channel"]
    holdout_ranks = holdout.join(recommendations, join_keys, "left").join(
        baseline, join_keys, "left"
    )
    report_evaluation(
        Lake(spark, lake_dir),
        MODEL,
        holdout_ranks,
        "hits",
        F.count("suggestion_rank"),
        F.count("popular_rank"),
    )
    return recommendations.join(
        holdout.selectExpr("author", "channel AS held_out_channel"), "author", "left"
    ).select(
        F.col("author").alias("author_display_name"),
        "suggestion_rank",
        "channel",
        "held_out_channel",
    )
