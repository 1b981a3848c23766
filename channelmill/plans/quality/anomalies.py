"""Anomaly checks that compare each run with previous runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelmill.functions.columns import named_struct
from channelmill.model import CHANNEL, RUN, VIDEO
from channelmill.operators.cleaning import get_histories
from channelmill.operators.frames import union_all
from channelmill.operators.sequences import build_ordered_groups
from channelmill.sources.tables import read_landed
from channelmill.workspace import materialize


def run_volume_anomalies(
    spark: SparkSession, data_dir: str, baseline_runs: int = 4
) -> DataFrame:
    """Flag runs whose video count is under half or over twice the rolling median of the channel's previous runs."""
    landed = union_all(read_landed(spark, data_dir, kind) for kind in (CHANNEL, VIDEO))
    runs = materialize(
        landed.groupBy(*RUN).agg(
            F.min("ingested_at").alias("run_at"),
            F.count_distinct("video_id").alias("videos"),
        )
    )
    numbered_runs = (
        build_ordered_groups(runs, ["channel"], ["run_at", "workflow"])
        .with_running_total(run_no=F.lit(1))
        .rows
    )
    # Explode each run into its own rolling window and those of the next `baseline_runs` runs.
    window_rows = numbered_runs.withColumn(
        "ahead", F.explode(F.sequence(F.lit(0), F.lit(baseline_runs)))
    )
    run_baselines = window_rows.groupBy(
        "channel", F.col("run_no") + F.col("ahead")
    ).agg(
        F.any_value(
            F.when(F.col("ahead") == 0, F.struct("workflow", "run_at", "videos")), True
        ).alias("run"),
        F.median(F.when(F.col("ahead") > 0, F.col("videos"))).alias("baseline"),
    )
    video_count = F.col("run.videos")
    baseline = F.col("baseline")
    volume_status = (
        F.when(baseline.isNull(), "first")
        .when(video_count < baseline / 2, "drop")
        .when(video_count > baseline * 2, "spike")
        .otherwise("normal")
    )
    return run_baselines.filter(F.col("run").isNotNull()).select(
        "channel", "run.*", "baseline", volume_status.alias("verdict")
    )


def counter_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cumulative video counters that decreased between snapshots, labeled `recount`, `zeroed` or `negative`.

    A drop to zero usually means the owner hid the count. Snapshots where the counter is null are skipped.
    """
    counters = VIDEO.fields_of_type("bigint")
    counter_values = {
        f"last_{name}": F.when(
            F.col(name).isNotNull(), named_struct(workflow="workflow", value=name)
        )
        for name in counters
    }
    history = get_histories(read_landed(spark, data_dir, VIDEO), VIDEO)
    counter_changes = [
        named_struct(
            counter=F.lit(name),
            ingested_at="ingested_at",
            previous_workflow=f"last_{name}.workflow",
            old_value=f"last_{name}.value",
            new_value=name,
        )
        for name in counters
    ]
    regression_type = (
        F.when(F.col("new_value") < 0, "negative")
        .when(F.col("new_value") == 0, "zeroed")
        .otherwise("recount")
    )
    return (
        history.with_previous(**counter_values)
        .rows.select("video_id", "workflow", F.inline(F.array(*counter_changes)))
        .filter("new_value < old_value")
        .withColumn("pattern", regression_type)
    )
