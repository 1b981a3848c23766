"""Forecast a video's next view count from its historical view rate and a learned decay curve."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from channelmill.functions.columns import named_struct
from channelmill.functions.times import MICROS_PER_DAY, micros_between
from channelmill.lake import Lake
from channelmill.model import VIDEO
from channelmill.operators.cleaning import RUN_ORDER, get_histories
from channelmill.operators.ranking import latest_per_key
from channelmill.plans.models.evaluation import log_error, report_evaluation
from channelmill.sources.tables import read_landed
from channelmill.workspace import materialize

MODEL = "view_forecast"

# Snapshots closer together than this give an unreliable view rate.
_MIN_RATE_DAYS = 0.5
# The decay curve has one bucket for each increase of about 10% in a video's age.
_AGEING_STEPS = 10
_CURVE_KEY = ["basis", "ageing"]


def _days_between(start: Column | str, end: Column | str) -> Column:
    return micros_between(start, end) / MICROS_PER_DAY


def _build_forecast_samples(landed: DataFrame) -> DataFrame:
    """Build forecast samples whose features use only the snapshot's timestamp and earlier snapshots.

    `steady_gain` is the view gain at the last known rate: that of a `recent` interval, falling back to the
    video's `lifetime` average. `ageing` is the bucketed log ratio of the video's current age to its age at that rate.
    `lesson` is the training example from the previous sample, so a video's last snapshot never leaks into training.
    """
    age = F.greatest(_days_between("published_at", "ingested_at"), F.lit(0)) + 1
    previous = F.col("before")
    days = _days_between(previous.ingested_at, "ingested_at")
    gain = F.col("view_count") - previous.view_count
    recent_rate = named_struct(
        basis=F.lit("recent"), daily=gain / days, age=previous.age + days / 2
    )
    lifetime_rate = named_struct(
        basis=F.lit("lifetime"),
        daily=previous.view_count / previous.age,
        age=previous.age / 2,
    )
    view_rate = F.coalesce("last_pace", lifetime_rate)
    features = {
        "basis": view_rate.basis,
        "ageing": F.rint(
            F.log((previous.age + days / 2) / view_rate.age) * _AGEING_STEPS
        ).cast("int"),
        "steady_gain": view_rate.daily * days,
    }
    is_valid_interval = (days >= _MIN_RATE_DAYS) & (gain >= 0)
    training_example = named_struct(
        basis=features["basis"],
        ageing=features["ageing"],
        factor=F.try_divide(gain, features["steady_gain"]),
    )
    history = (
        get_histories(landed, VIDEO)
        .row_by_row(lambda df: df.filter("view_count >= 0").withColumn("age", age))
        .with_previous(before=F.struct("ingested_at", "view_count", "age"))
        .with_previous(
            last_pace=F.when(is_valid_interval, recent_rate),
            older_views=previous.view_count,
        )
        .with_previous(
            lesson=F.when(is_valid_interval, training_example).otherwise(
                training_example.withField("factor", F.lit(None))
            )
        )
    )
    return history.rows.filter(previous.isNotNull()).select(
        "video_id",
        *RUN_ORDER,
        "older_views",
        previous.view_count.alias("previous_views"),
        F.col("view_count").alias("actual_views"),
        *(value.alias(name) for name, value in features.items()),
        "lesson",
    )


def forecast_video_views(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Hold out and forecast the latest view count of every video with at least three snapshots.

    The model is a small lookup table of the median ratio of actual to constant-rate gain for each ageing
    bucket. Medians are robust to recounts and viral spikes. The table is saved and read back for scoring;
    the holdout error is reported alongside that of a no-change baseline.
    """
    lake = Lake(spark, lake_dir)
    samples = materialize(_build_forecast_samples(read_landed(spark, data_dir, VIDEO)))
    training = samples.select("lesson.*").filter(F.col("factor").isNotNull())
    decay_curve = lake.keyed_table(f"{MODEL}_model", _CURVE_KEY)
    decay_curve.replace(
        training.groupBy(*_CURVE_KEY).agg(
            F.percentile_approx("factor", 0.5).alias("factor")
        )
    )

    holdout = latest_per_key(
        samples.filter(F.col("older_views").isNotNull()), ["video_id"], RUN_ORDER
    )
    predicted = F.col("previous_views") + F.col("steady_gain") * F.coalesce(
        "factor", F.lit(1.0)
    )
    forecasts = materialize(
        holdout.join(decay_curve.read(), _CURVE_KEY, "left").select(
            "video_id",
            F.col("ingested_at").alias("target_at"),
            "previous_views",
            "actual_views",
            predicted.alias("predicted_views"),
        )
    )
    errors = (
        F.percentile_approx(log_error(name, "actual_views"), 0.5)
        for name in ("predicted_views", "previous_views")
    )
    report_evaluation(lake, MODEL, forecasts, "median log error", *errors)
    return forecasts
