"""Load the warehouse from the landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelmill.lake import Lake
from channelmill.model import CHANNEL, RUN, get_kind
from channelmill.operators.cleaning import clean, clean_stored
from channelmill.operators.frames import get_distinct_runs, with_artists
from channelmill.plans.transform.publishing import (
    publish_runs,
    normalize_artist_slugs,
    read_warehouse_rows,
)
from channelmill.sinks import warehouse
from channelmill.sources.tables import read_all_landed, read_landed, read_table
from channelmill.workspace import materialize

CONFORMED_CHANNELS = "conformed_channel"
REJECTED_RUNS = "refused_channel_runs"


def load_landed_runs(lake: Lake, data_dir: str, workflow: str | None = None) -> None:
    landed = read_all_landed(lake.spark, data_dir, workflow)
    runs = with_artists(
        get_distinct_runs(landed.values()),
        read_table(lake.spark, data_dir, "channel_runs", workflow),
    )
    publish_runs(lake, landed, normalize_artist_slugs(runs), clean_stored)


def warehouse_load_by_artist(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    workflow: str | None = None,
) -> DataFrame:
    """Backfill the warehouse from the landed runs, and return run and row counts by artist, kind and ingest date.

    New runs are appended and reloaded runs are overwritten. The `run_outcomes` table records why a run was rejected.
    """
    lake = Lake(spark, lake_dir)
    load_landed_runs(lake, data_dir, workflow)
    partitions = read_warehouse_rows(lake).groupBy(
        "artist_name_slug", "kind", warehouse.INGEST_DATE
    )
    return partitions.agg(
        F.concat_ws("_", "artist_name_slug", "kind").alias("table_name"),
        F.count_distinct("workflow").alias("run_count"),
        F.count("*").alias("row_count"),
    )


def warehouse_conform_channels(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    workflow: str | None = None,
) -> DataFrame:
    """Conform processed channel rows to the warehouse schema, and return each row with a `loaded` flag.

    A single null in a required column rejects the whole run, even if it would pass the 90% quality rule. The
    `refused_channel_runs` table records the run and the offending column.
    """
    lake = Lake(spark, lake_dir)
    landed = read_landed(spark, data_dir, CHANNEL, workflow)
    channels = materialize(clean(landed, CHANNEL))
    rejected = materialize(warehouse.find_null_violations(channels, CHANNEL))
    accepted = channels.join(rejected, list(RUN), "left_anti").select(
        *warehouse.declared_columns(CHANNEL), *RUN
    )
    tables = lake.run_tables(CONFORMED_CHANNELS)
    tables.publish(landed, {CONFORMED_CHANNELS: accepted, REJECTED_RUNS: rejected})
    lake.catalog.register(tables.folder)

    join_keys = [*RUN, "channel_id"]
    stored = lake.catalog.table(CONFORMED_CHANNELS).select(
        *join_keys, F.lit(True).alias("found")
    )
    return channels.join(stored, join_keys, "left").select(
        *RUN, *warehouse.COLUMNS[CHANNEL], F.col("found").isNotNull().alias("loaded")
    )


def artist_table(
    spark: SparkSession, lake_dir: str, artist_name_slug: str, kind: str
) -> DataFrame:
    """Read one artist's warehouse table of channels, videos or comments."""
    return warehouse.get_artist_rows(
        Lake(spark, lake_dir).published, artist_name_slug, get_kind(kind)
    )
