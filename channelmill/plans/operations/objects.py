"""Jobs on the object store listing: partition crawling, retention and abandoned run detection.

These jobs modify only the lake's stored copy of the listing, never the objects themselves. Objects removed from
the copy are left for a process with delete permissions to clean up.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from channelmill import layout
from channelmill.functions.columns import total
from channelmill.functions.times import MICROS_PER_DAY, micros_between, parse_time
from channelmill.lake import Lake
from channelmill.model import KINDS, RUN, RecordKind
from channelmill.operators.events import parse_completion_events
from channelmill.operators.skew import lookup
from channelmill.sources.tables import read_table

CRAWLED_PARTITIONS = "crawled_partitions"
RETAINED_OBJECTS = "retained_objects"

# Lifecycle rule: the ages in days at which an object transitions to cold storage and expires.
TRANSITION_DAYS = 30
EXPIRY_DAYS = 60
COLD_STORAGE_CLASS = "STANDARD_IA"

_RUN_FOLDER_PATTERN = r"\Achannel=([^/]+)/workflow=([^/]+)/"
_DATA_FILE_PATTERN = (
    _RUN_FOLDER_PATTERN + layout.PROCESSED_AREA + r"/([^/]+)/[^/_.][^/]*\.parquet\z"
)


def _match_object_keys(
    objects: DataFrame, pattern: str, column_names: list[str]
) -> DataFrame:
    """Return the objects whose key matches `pattern`, with its capture groups extracted into `column_names`."""
    capture_groups = {
        name: F.regexp_extract("object_key", pattern, i)
        for i, name in enumerate(column_names, 1)
    }
    return objects.filter(F.col("object_key").rlike(pattern)).withColumns(
        capture_groups
    )


def catalog_crawl_partitions(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Crawl the listing for processed data, and catalog each table's run partitions with location and size.

    Each crawl overwrites the previous entries, so deleted partitions are also removed from the catalog.
    """
    files = _match_object_keys(
        read_table(spark, data_dir, "lake_objects"),
        _DATA_FILE_PATTERN,
        [*RUN, "table_name"],
    )
    location_template = f"s3://%s/channel=%s/workflow=%s/{layout.PROCESSED_AREA}/%s/"
    partitions = files.groupBy("bucket_name", "table_name", *RUN).agg(
        F.format_string(location_template, "bucket_name", *RUN, "table_name").alias(
            "location"
        ),
        F.count("*").alias("file_count"),
        total("size_bytes").alias("total_bytes"),
        F.max("modified_at").alias("last_modified"),
    )
    return Lake(spark, lake_dir).replace_table(CRAWLED_PARTITIONS, partitions)


def with_lifecycle_action(objects: DataFrame, sweep_at: Column) -> DataFrame:
    age_micros = micros_between("modified_at", sweep_at)
    action = (
        F.when(age_micros >= EXPIRY_DAYS * MICROS_PER_DAY, "expire")
        .when(age_micros >= TRANSITION_DAYS * MICROS_PER_DAY, "transition")
        .otherwise("keep")
    )
    return objects.withColumn("action", action)


def get_retained_objects(classified_objects: DataFrame) -> DataFrame:
    """Return the objects that have not expired, each with its `storage_class`."""
    storage_class = F.when(
        F.col("action") == "transition", COLD_STORAGE_CLASS
    ).otherwise("STANDARD")
    return (
        classified_objects.filter("action <> 'expire'")
        .withColumn("storage_class", storage_class)
        .drop("action")
    )


def lake_retention_sweep(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    sweep_at: str | None = None,
) -> DataFrame:
    """Apply the lifecycle rule, store the retained listing, and aggregate the objects by area and action.

    `sweep_at` is an ISO-8601 timestamp. It defaults to the latest `modified_at`, which makes a sweep reproducible.
    """
    objects = read_table(spark, data_dir, "lake_objects")
    sweep_time = (
        F.max("modified_at") if sweep_at is None else parse_time(F.lit(sweep_at))
    )
    sweep_micros = objects.agg(F.unix_micros(sweep_time)).first()[0]
    if sweep_at is not None and sweep_micros is None:
        raise ValueError(f"sweep_at is not an ISO-8601 time: {sweep_at!r}")
    classified_objects = with_lifecycle_action(
        objects, F.timestamp_micros(F.lit(sweep_micros).cast("bigint"))
    )
    Lake(spark, lake_dir).keyed_table(
        RETAINED_OBJECTS, ["bucket_name", "object_key"]
    ).replace(get_retained_objects(classified_objects))

    path_segment = F.split_part("object_key", F.lit("/"), F.lit(3))
    area = F.when(
        path_segment.isin(layout.RAW_AREA, layout.REPORT_AREA, layout.PROCESSED_AREA),
        path_segment,
    ).otherwise("other")
    return classified_objects.groupBy("bucket_name", area.alias("area"), "action").agg(
        F.count("*").alias("object_count"),
        total("size_bytes").alias("total_bytes"),
        F.min("modified_at").alias("oldest_at"),
    )


def get_run_objects(objects: DataFrame) -> DataFrame:
    """Return the objects inside run folders, each with its run and its folder-relative key (`inner_key`)."""
    return _match_object_keys(
        objects, _RUN_FOLDER_PATTERN + r"((?s).*)", [*RUN, "inner_key"]
    )


def collect_missing_kinds(get_expected_key: Callable[[RecordKind], str]) -> Column:
    """Aggregate `get_run_objects` rows into a comma-separated list of kinds whose expected `inner_key` is missing."""
    is_missing_by_kind = {
        kind.name: F.count_if(F.col("inner_key") == get_expected_key(kind)) == 0
        for kind in KINDS
    }
    return F.concat_ws(
        ",",
        *(F.when(is_missing, name) for name, is_missing in is_missing_by_kind.items()),
    )


def summarize_run_folders(objects: DataFrame) -> DataFrame:
    """Return the size, last modified time and kinds with no landed file for each run folder in each bucket."""
    folders = get_run_objects(objects).groupBy("bucket_name", *RUN)
    return folders.agg(
        F.count("*").alias("object_count"),
        total("size_bytes").alias("total_bytes"),
        F.max("modified_at").alias("last_modified"),
        collect_missing_kinds(lambda kind: layout.raw_file_path(kind.name)).alias(
            "missing_kinds"
        ),
    )


def abandoned_run_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find run folders with no completion event, which neither transform nor rollback will process."""
    folders = summarize_run_folders(read_table(spark, data_dir, "lake_objects"))
    events = parse_completion_events(read_table(spark, data_dir, "bus_events"))
    announced_runs = events.select(F.col("correlation_id").alias("workflow")).distinct()
    return lookup(folders, announced_runs, "workflow", "left_anti").select(
        *folders.columns
    )
