"""Build each of the three processed tables independently, without a quality gate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from channelmill.lake import Lake
from channelmill.model import CHANNEL, COMMENT, VIDEO, RecordKind
from channelmill.operators.cleaning import clean
from channelmill.sources.tables import read_landed


def curate(lake: Lake, landed: DataFrame, kind: RecordKind) -> DataFrame:
    """Clean `landed`, overwrite its runs in the processed table for `kind`, and return the stored table."""
    return lake.replace_runs(
        kind.processed_table,
        landed,
        clean(landed, kind).select(*kind.processed_columns),
    )


def curate_channels(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    workflow: str | None = None,
) -> DataFrame:
    """Write one typed row per channel and run. Channels without a valid timestamp are kept."""
    return curate(
        Lake(spark, lake_dir), read_landed(spark, data_dir, CHANNEL, workflow), CHANNEL
    )


def curate_videos(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    workflow: str | None = None,
) -> DataFrame:
    """Write one typed row per video and run, with its duration in seconds. Drop rows without an id or valid timestamp."""
    return curate(
        Lake(spark, lake_dir), read_landed(spark, data_dir, VIDEO, workflow), VIDEO
    )


def curate_comments(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    workflow: str | None = None,
) -> DataFrame:
    """Write one typed row per comment and run, with its text unchanged. Drop rows without an id or valid timestamp."""
    return curate(
        Lake(spark, lake_dir), read_landed(spark, data_dir, COMMENT, workflow), COMMENT
    )
