"""Track video changes across runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelmill.functions.columns import named_struct
from channelmill.lake import Lake
from channelmill.model import RUN, VIDEO
from channelmill.operators.cleaning import RUN_ORDER, clean_stored, get_histories
from channelmill.operators.frames import union_all
from channelmill.operators.gathering import apply_by_record
from channelmill.operators.sequences import build_ordered_groups
from channelmill.sources.tables import read_landed
from channelmill.workspace import materialize

METADATA_HISTORY = "video_metadata_history"


def video_metadata_history(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build an SCD Type 2 history of each video's title and tags, with a validity period per version.

    A late-arriving run can split an existing version and renumber later ones, so the table is fully rebuilt.
    """
    metadata = F.struct("title", "tags")
    is_new_version = ~metadata.eqNullSafe(F.col("before"))
    versioned_snapshots = (
        get_histories(read_landed(spark, data_dir, VIDEO), VIDEO)
        .with_previous(before=metadata)
        .with_running_total(own_version=is_new_version.cast("int"))
        .rows
    )
    # The first snapshot of a version also supplies `valid_to` for the previous version.
    version = F.col("own_version")
    version_numbers = F.when(
        is_new_version & (version > 1), F.array(version, version - 1)
    ).otherwise(F.array(version))
    is_in_version = F.col("version_no") == version
    history = (
        versioned_snapshots.withColumn(
            "version_no", F.explode(version_numbers.cast("array<int>"))
        )
        .groupBy("video_id", "version_no")
        .agg(
            F.any_value(F.when(is_in_version, metadata), True).alias("metadata"),
            F.min("ingested_at").alias("valid_from"),
            F.max(F.when(~is_in_version, F.col("ingested_at"))).alias("valid_to"),
            F.count_if(is_in_version).alias("snapshots"),
        )
        .select(
            "video_id",
            "version_no",
            "metadata.*",
            "valid_from",
            "valid_to",
            "snapshots",
        )
    )
    return Lake(spark, lake_dir).replace_table(METADATA_HISTORY, history)


def video_changes_between_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a change feed from full snapshots: videos added, removed or edited since the channel's previous run."""
    videos = materialize(
        clean_stored(read_landed(spark, data_dir, VIDEO), VIDEO).select(
            *RUN,
            "ingested_at",
            "video_id",
            F.struct("title", "duration", "tags").alias("metadata"),
        )
    )
    runs = materialize(
        videos.groupBy(*RUN).agg(F.min("ingested_at").alias("ingested_at"))
    )
    run_pairs = materialize(
        build_ordered_groups(runs, ["channel"], RUN_ORDER)
        .with_previous(previous_workflow=F.col("workflow"))
        .rows.filter(F.col("previous_workflow").isNotNull())
        .drop("ingested_at")
    )

    def select_side(run_column: str, is_new: bool) -> DataFrame:
        comparison = named_struct(
            workflow="workflow",
            previous_workflow="previous_workflow",
            is_new=F.lit(is_new),
        )
        return run_pairs.select(
            "channel", comparison.alias("step"), F.col(run_column).alias("workflow")
        )

    # A run is the new side of one comparison and the old side of the next.
    comparisons = union_all(
        [select_side("workflow", True), select_side("previous_workflow", False)]
    )
    comparisons = materialize(
        comparisons.groupBy(*RUN).agg(F.collect_list("step").alias("steps"))
    )
    change_key = [*RUN, "previous_workflow", "video_id"]

    def pair_snapshots(df: DataFrame, partition_keys: list[str]) -> DataFrame:
        exploded = df.select(
            *partition_keys, "channel", "video_id", "metadata", F.inline("steps")
        )
        return exploded.groupBy(*partition_keys, *change_key).agg(
            F.any_value(F.when(~F.col("is_new"), F.col("metadata")), True).alias("old"),
            F.any_value(F.when(F.col("is_new"), F.col("metadata")), True).alias("new"),
        )

    old, new = F.col("old"), F.col("new")
    return (
        apply_by_record(videos, "video_id", pair_snapshots, comparisons, presorted=True)
        .filter(~old.eqNullSafe(new))
        .select(
            *change_key,
            F.when(old.isNull(), "added")
            .when(new.isNull(), "removed")
            .otherwise("edited")
            .alias("change_type"),
            old.title.alias("old_title"),
            new.title.alias("new_title"),
        )
    )
