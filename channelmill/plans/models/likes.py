"""Estimate like counts that video owners have hidden."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from channelmill.lake import Lake
from channelmill.model import VIDEO
from channelmill.operators.cleaning import current_rows
from channelmill.operators.skew import lookup
from channelmill.plans.analytics.catalogue import length_band
from channelmill.plans.models.evaluation import log_error, report_evaluation
from channelmill.sources.tables import read_landed
from channelmill.workspace import materialize

MODEL = "hidden_likes"

# Smooth each channel's rate towards the global mean, as if it had this many extra videos at that mean.
_PRIOR_VIDEOS = 2
_RIDGE_PENALTY = 1e-3


def _build_features(global_rate: float) -> list[Column]:
    """Build features that exclude a video's own likes. The channel rate is leave-one-out for training videos."""
    other_video_count = F.col("channel_videos") - F.col("rate").isNotNull().cast("int")
    other_rate_sum = F.zeroifnull("channel_rates") - F.zeroifnull("rate")
    channel_rate = (other_rate_sum + _PRIOR_VIDEOS * global_rate) / (
        other_video_count + _PRIOR_VIDEOS
    )
    comment_rate = F.log1p(F.greatest("comment_count", F.lit(0))) - F.log1p(
        "view_count"
    )
    band_indicators = [
        (F.col("length_band") == band).cast("double")
        for band in ("short", "medium", "long", "very_long")
    ]
    return [channel_rate, F.log1p("view_count"), comment_rate, *band_indicators]


def _with_estimates(videos: DataFrame, global_rate: float) -> DataFrame:
    channel_stats = videos.groupBy("channel").agg(
        F.sum("rate").alias("channel_rates"), F.count("rate").alias("channel_videos")
    )
    videos = lookup(videos, materialize(channel_stats), "channel")
    features = _build_features(global_rate)
    training = videos.filter("subset = 'train'").select(
        "rate", array_to_vector(F.array(*features)).alias("features")
    )
    model = LinearRegression(
        labelCol="rate", regParam=_RIDGE_PENALTY, solver="normal"
    ).fit(training)
    predicted_rate = sum(
        (
            float(weight) * feature
            for weight, feature in zip(model.coefficients, features)
        ),
        F.lit(model.intercept),
    )
    predicted_likes = F.expm1(predicted_rate + F.log1p("view_count"))
    return videos.withColumn(
        "estimated_likes",
        F.least(F.greatest(predicted_likes, F.lit(0.0)), F.col("view_count")),
    )


def estimate_hidden_likes(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Estimate likes for every video with views, mainly to impute hidden counts that landed as zero.

    A ridge regression predicts log likes per view from the channel's other videos and the video's duration,
    views and comments. A fifth of the videos with visible likes are held out, and the holdout error is
    reported alongside that of a global median rate baseline.
    """
    subset = (
        F.when(F.zeroifnull("like_count") <= 0, "hidden")
        .when(F.col("view_count") % 5 == 0, "test")
        .otherwise("train")
    )
    viewed_videos = current_rows(read_landed(spark, data_dir, VIDEO), VIDEO).filter(
        "view_count > 0"
    )
    videos = materialize(
        viewed_videos.select(
            "video_id",
            "channel",
            *VIDEO.fields_of_type("bigint"),
            subset.alias("subset"),
            length_band(F.col("total_seconds")).alias("length_band"),
            F.when(
                subset == "train", F.log1p("like_count") - F.log1p("view_count")
            ).alias("rate"),
        )
    )
    likes_per_view = F.percentile_approx(F.col("like_count") / F.col("view_count"), 0.5)
    global_rate, median_likes_per_view = (
        videos.filter("subset = 'train'").agg(F.avg("rate"), likes_per_view).first()
    )
    if global_rate is None:
        scored = videos.withColumn("estimated_likes", F.lit(0.0))
    else:
        scored = _with_estimates(videos, global_rate)

    estimates = [
        F.col("estimated_likes"),
        F.col("view_count") * (median_likes_per_view or 0.0),
    ]
    errors = (F.avg(log_error(estimate, "like_count")) for estimate in estimates)
    report_evaluation(
        Lake(spark, lake_dir),
        MODEL,
        scored.filter("subset = 'test'"),
        "mean log error",
        *errors,
    )
    return scored.select(
        "video_id", "subset", "view_count", "like_count", "estimated_likes"
    )
