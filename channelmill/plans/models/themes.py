"""Topic modelling to discover themes in comments."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, CountVectorizerModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from channelmill.functions.columns import safe_divide
from channelmill.functions.text import words
from channelmill.functions.times import utc_week
from channelmill.lake import Lake
from channelmill.model import COMMENT
from channelmill.operators.cleaning import current_rows, get_valid_rows
from channelmill.operators.ranking import top_per_group
from channelmill.operators.skew import lookup
from channelmill.sources.tables import read_landed
from channelmill.workspace import materialize

MODEL_TABLE = "comment_theme_words"
NO_THEME = 0

# A word must appear in at least this many documents to be informative.
_MIN_DOC_FREQUENCY = 3
# Clusters are merged into one theme when the cosine similarity of their centroids exceeds this.
_THEME_MERGE_THRESHOLD = 0.4
# A word is a theme keyword if its count there is at least this many standard deviations above the expected count.
_MIN_SIGNIFICANCE = 3.0
_WORDS_PER_LABEL = 5


def _build_tfidf_vectors(document_words: DataFrame, dimensions: int) -> DataFrame:
    """Build a TF-IDF vector per document: a run's comments on one video, pooled as single comments are too short.

    Words are first hashed into `dimensions` buckets, which bounds model and document size without dropping words.
    """
    hash_bucket = F.pmod(F.xxhash64("word"), F.lit(dimensions)).cast("string")
    documents = materialize(
        document_words.groupBy("pool").agg(F.collect_set(hash_bucket).alias("slots"))
    )
    vectorizer = CountVectorizerModel.from_vocabulary(
        list(map(str, range(dimensions))), "slots", "hashed"
    )
    hashed = vectorizer.transform(documents)
    tfidf = (
        IDF(minDocFreq=_MIN_DOC_FREQUENCY, inputCol="hashed", outputCol="features")
        .fit(hashed)
        .transform(hashed)
    )
    return materialize(tfidf.select("pool", "features")).filter(
        F.array_max(F.unwrap_udt("features")["values"]) > 0
    )


def _merge_similar_clusters(
    centroids: np.ndarray, cluster_sizes: Mapping[int, int]
) -> list[int]:
    """Map each cluster to a new theme ID or that of a larger, similar cluster. IDs start at 1, largest first."""
    theme_ids = [NO_THEME] * len(centroids)
    representatives = []
    for cluster in sorted(
        cluster_sizes, key=lambda cluster: (-cluster_sizes[cluster], cluster)
    ):
        similarities = centroids[representatives] @ centroids[cluster]
        if similarities.max(initial=0) > _THEME_MERGE_THRESHOLD:
            theme_ids[cluster] = int(similarities.argmax()) + 1
        else:
            representatives.append(cluster)
            theme_ids[cluster] = len(representatives)
    return theme_ids


def fit_themes(
    comments: DataFrame, clusters: int, dimensions: int, seed: int
) -> DataFrame:
    """Cluster the pooled comments with spherical k-means and return each theme's keywords.

    A word's `evidence` is the log ratio of its relative frequency in the theme to that across all themes.
    """
    document_words = comments.select(
        F.struct("workflow", "video_id").alias("pool"), F.explode("words").alias("word")
    )
    document_words = materialize(document_words.distinct())
    if (
        document_words.isEmpty()
        or (vectors := _build_tfidf_vectors(document_words, dimensions)).isEmpty()
    ):
        return comments.sparkSession.createDataFrame(
            [], "word string, theme int, evidence double, surprise double"
        )
    model = KMeans(
        k=clusters,
        distanceMeasure="cosine",
        maxIter=10,
        seed=seed,
        predictionCol="cluster",
    ).fit(vectors)
    clustered = lookup(
        document_words, model.transform(vectors).select("pool", "cluster"), "pool"
    )
    word_counts = materialize(clustered.groupBy("word", "cluster").count())
    cluster_sizes = dict(word_counts.groupBy("cluster").sum("count").collect())
    theme_ids = _merge_similar_clusters(np.array(model.clusterCenters()), cluster_sizes)
    theme_shares = np.bincount(
        [theme_ids[cluster] for cluster in cluster_sizes], list(cluster_sizes.values())
    ) / sum(cluster_sizes.values())

    observed = F.col("seen")
    expected = (
        F.sum(observed).over(Window.partitionBy("word"))
        * F.lit(theme_shares.tolist())[F.col("theme")]
    )
    return (
        word_counts.groupBy("word", F.lit(theme_ids)[F.col("cluster")].alias("theme"))
        .agg(F.sum("count").alias("seen"))
        .withColumns(
            {
                "evidence": F.log(observed / expected),
                "surprise": (observed - expected) / F.sqrt(expected + 1),
            }
        )
        .filter(F.col("surprise") >= _MIN_SIGNIFICANCE)
        .drop("seen")
    )


def assign_themes(comments: DataFrame, theme_keywords: DataFrame) -> DataFrame:
    """Assign each comment the `theme` its `words` score highest for. Comments that match no keyword are omitted."""
    keyword_matches = lookup(
        comments.select("comment_id", F.explode("words").alias("word")),
        theme_keywords,
        "word",
    )
    theme_scores = keyword_matches.groupBy("comment_id", "theme").agg(
        F.sum("evidence").alias("support")
    )
    return top_per_group(
        theme_scores, ["comment_id"], [F.desc("support"), "theme"], 1, "choice"
    )


def _build_theme_labels(theme_keywords: DataFrame) -> DataFrame:
    top_keywords = top_per_group(
        theme_keywords,
        ["theme"],
        [F.desc("surprise"), "word"],
        _WORDS_PER_LABEL,
        "place",
    )
    sorted_words = F.array_sort(F.collect_list(F.struct("place", "word"))).word
    return top_keywords.groupBy("theme").agg(
        F.array_join(sorted_words, " ").alias("theme_words")
    )


def _compute_weekly_shares(weekly_comments: DataFrame, num_themes: int) -> DataFrame:
    """Compute theme counts and shares by channel and week, and the change since the channel's previous observed week."""
    counts = F.array(
        *(F.count_if(F.col("theme") == theme) for theme in range(num_themes + 1))
    )
    weekly_counts = weekly_comments.groupBy("channel", "week_start").agg(
        counts.alias("counts"), F.count("*").alias("total")
    )
    previous_week = F.lag(F.struct("counts", "total")).over(
        Window.partitionBy("channel").orderBy("week_start")
    )
    share = safe_divide(F.col("comments"), F.col("total"))
    previous_share = safe_divide(
        F.get("before.counts", F.col("theme")), F.col("before.total")
    )
    return (
        weekly_counts.withColumn("before", previous_week)
        .select("*", F.posexplode("counts").alias("theme", "comments"))
        .filter((share > 0) | (previous_share > 0))
        .withColumns({"share": share, "share_change": share - previous_share})
    )


def comment_themes(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    clusters: int = 24,
    dimensions: int = 8_192,
    seed: int = 1,
) -> DataFrame:
    """Discover recurring comment themes and track their weekly shares in each channel.

    Similar `clusters` are merged into one theme.
    Each theme is labelled with its top keywords; theme 0 holds the comments that match no keyword. A
    comment counts once in each week in which a run of the channel ingested it. A theme that disappears has
    one final row with a share of 0.
    """
    landed = read_landed(spark, data_dir, COMMENT)
    distinct_words = F.array_distinct(words("text_display")).alias("words")
    comments = materialize(
        current_rows(landed, COMMENT).select(
            "comment_id", "workflow", "video_id", distinct_words
        )
    )
    model_table = Lake(spark, lake_dir).keyed_table(MODEL_TABLE, ["word", "theme"])
    model_table.replace(fit_themes(comments, clusters, dimensions, seed))
    theme_keywords = model_table.read()

    weekly_comments = get_valid_rows(landed, COMMENT).select(
        "channel", utc_week("ingested_at").alias("week_start"), "comment_id"
    )
    weekly_comments = lookup(
        weekly_comments.distinct(),
        assign_themes(comments, theme_keywords),
        "comment_id",
        "left",
    )
    shares = lookup(
        _compute_weekly_shares(weekly_comments.fillna({"theme": NO_THEME}), clusters),
        _build_theme_labels(theme_keywords),
        "theme",
        "left",
    )
    return shares.select(
        "channel",
        "week_start",
        "theme",
        "theme_words",
        "comments",
        "share",
        "share_change",
    )
