"""Track channel changes across runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from channelmill.functions.columns import safe_divide
from channelmill.functions.times import MICROS_PER_DAY, micros_between, utc_date
from channelmill.model import CHANNEL, HARVEST_PERIOD_DAYS
from channelmill.operators.cleaning import RUN_ORDER, get_histories, get_snapshots
from channelmill.operators.ranking import latest_per_key
from channelmill.sources.tables import read_landed

_COUNT_COLUMNS = CHANNEL.fields_of_type("bigint")


def channels_as_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand weekly channel snapshots into a daily series of the latest known state at the end of each day.

    Each day's last snapshot is forward-filled until the next snapshot date, which avoids a calendar table join.
    """
    landed = read_landed(spark, data_dir, CHANNEL).withColumn(
        "seen_on", utc_date("ingested_at")
    )
    daily_snapshots = latest_per_key(
        get_snapshots(landed, CHANNEL), ["channel_id", "seen_on"], RUN_ORDER
    )
    next_seen_on = F.lead("seen_on").over(
        Window.partitionBy("channel_id").orderBy("seen_on")
    )
    fill_end_date = F.coalesce(
        F.date_sub("next_seen_on", 1), landed.select(F.max("seen_on")).scalar()
    )
    return (
        daily_snapshots.withColumn("next_seen_on", next_seen_on)
        .withColumn("final_age", F.date_diff(fill_end_date, "seen_on"))
        .withColumn("age_days", F.explode(F.sequence(F.lit(0), "final_age")))
        .select(
            "channel_id",
            F.date_add("seen_on", F.col("age_days")).alias("as_of_date"),
            "workflow",
            "channel_name",
            *_COUNT_COLUMNS,
            "age_days",
            (F.col("age_days") > HARVEST_PERIOD_DAYS).alias("stale"),
        )
    )


def channel_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in each channel's subscriber, view and video counts between consecutive snapshots."""
    history = get_histories(read_landed(spark, data_dir, CHANNEL), CHANNEL)
    deltas = {name: F.try_subtract(name, f"before.{name}") for name in _COUNT_COLUMNS}
    elapsed_days = micros_between("before.ingested_at", "ingested_at") / MICROS_PER_DAY
    return history.with_previous(
        before=F.struct("ingested_at", *_COUNT_COLUMNS)
    ).rows.select(
        "channel_id",
        "workflow",
        "ingested_at",
        "subscriber_count",
        "total_views",
        deltas["subscriber_count"].alias("subscribers_gained"),
        deltas["total_views"].alias("views_gained"),
        deltas["video_count"].alias("videos_gained"),
        safe_divide(deltas["total_views"], elapsed_days).alias("views_per_day"),
    )
