"""Cluster channels into peer groups."""

from __future__ import annotations

from dataclasses import astuple, dataclass, replace

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from channelmill.functions.columns import named_struct
from channelmill.lake import Lake
from channelmill.model import VIDEO
from channelmill.operators.cleaning import current_rows
from channelmill.sources.tables import read_landed
from channelmill.workspace import materialize

MODEL_TABLE = "channel_segment_model"
FEATURES = ("catalogue_size", "reach", "liking", "talk")

# A standard deviation below this is floating-point noise, so the feature is treated as constant.
_MIN_DEVIATION = 1e-9
_MAX_ITERATIONS = 100


@dataclass(frozen=True)
class SegmentModel:
    """Scaling parameters and centroids for assigning an existing or new channel to a segment."""

    means: list[float]
    scales: list[float]
    centres: list[list[float]]

    def point(self) -> list[Column]:
        return [
            (F.col(name) - mean) * scale
            for name, mean, scale in zip(FEATURES, self.means, self.scales)
        ]

    def nearest(self) -> Column:
        """Return the squared `distance` to the nearest centroid, and its `segment`."""
        distances = [
            sum(F.pow(x - c, 2) for x, c in zip(self.point(), centroid))
            for centroid in self.centres
        ]
        return F.array_min(
            F.array(
                *(
                    named_struct(distance=d, segment=F.lit(i))
                    for i, d in enumerate(distances)
                )
            )
        )

    def assign(self, channels: DataFrame) -> DataFrame:
        return channels.withColumn("segment", self.nearest().segment)

    def save(self, lake: Lake) -> None:
        columns = (
            F.lit(value).alias(name)
            for name, value in zip(("means", "scales", "centres"), astuple(self))
        )
        with lake.folder(MODEL_TABLE).load() as load:
            load.replace(
                MODEL_TABLE, lake.spark.range(0, 1, numPartitions=1).select(*columns)
            )

    @classmethod
    def load(cls, lake: Lake) -> SegmentModel:
        return cls(**lake.folder(MODEL_TABLE).read(MODEL_TABLE).first().asDict())


def build_channel_features(videos: DataFrame) -> DataFrame:
    """Compute each channel's `FEATURES` from one row per video. Null and negative counts are treated as 0."""
    log_views, log_likes, log_comments = (
        F.log1p(F.greatest(name, F.lit(0))) for name in VIDEO.fields_of_type("bigint")
    )
    features = [
        F.log(F.count("*")),
        F.avg(log_views),
        F.avg(log_likes - log_views),
        F.avg(log_comments - log_views),
    ]
    return videos.groupBy("channel").agg(
        *(feature.alias(name) for name, feature in zip(FEATURES, features))
    )


def fit_segments(channels: DataFrame, segments: int, seed: int) -> SegmentModel:
    feature_stats = [
        F.array(*(F.zeroifnull(agg_func(name)) for name in FEATURES))
        for agg_func in (F.avg, F.stddev_pop)
    ]
    means, stddevs = channels.agg(*feature_stats).first()
    model = SegmentModel(
        means,
        [1 / std if std > _MIN_DEVIATION else 0.0 for std in stddevs],
        [[0.0] * len(FEATURES)],
    )
    if not any(model.scales):
        return model
    vectors = channels.select(
        array_to_vector(F.array(*model.point())).alias("features")
    )
    # The block solver fails when initialized with fewer than k centroids, which can happen on small datasets.
    kmeans_model = KMeans(
        k=segments, seed=seed, maxIter=_MAX_ITERATIONS, tol=1e-3, solver="row"
    ).fit(vectors)
    clusters = zip(kmeans_model.clusterCenters(), kmeans_model.summary.clusterSizes)
    return _add_missing_centroids(
        replace(
            model, centres=[centroid.tolist() for centroid, size in clusters if size]
        ),
        channels,
        segments,
    )


def _add_missing_centroids(
    model: SegmentModel, channels: DataFrame, segments: int
) -> SegmentModel:
    """If k-means returns too few clusters, seed each new one with the channel farthest from its centroid."""
    while len(model.centres) < segments:
        distance, farthest_point = channels.agg(
            F.max(F.struct(model.nearest().distance, F.array(*model.point())))
        ).first()[0]
        if distance <= _MIN_DEVIATION**2:
            break
        model = _refine_centroids(
            replace(model, centres=[*model.centres, farthest_point]), channels
        )
    return model


def _refine_centroids(model: SegmentModel, channels: DataFrame) -> SegmentModel:
    """Update each centroid to the mean of its channels until convergence or `_MAX_ITERATIONS`."""
    mean_point = F.array(*map(F.avg, model.point()))
    for _ in range(_MAX_ITERATIONS):
        centroids = [
            point
            for _, point in sorted(
                model.assign(channels).groupBy("segment").agg(mean_point).collect()
            )
        ]
        if len(centroids) == len(model.centres) and np.allclose(
            centroids, model.centres
        ):
            break
        model = replace(model, centres=centroids)
    return model


def channel_segments(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    segments: int = 4,
    seed: int = 1,
) -> DataFrame:
    """Cluster channels into peer groups by catalogue size, reach, like rate and comment rate.

    The model is saved; use `SegmentModel.load(lake).assign(build_channel_features(videos))` to assign new channels.
    """
    channels = materialize(
        build_channel_features(current_rows(read_landed(spark, data_dir, VIDEO), VIDEO))
    )
    model = fit_segments(channels, segments, seed)
    model.save(Lake(spark, lake_dir))
    return model.assign(channels)
