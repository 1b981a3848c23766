"""Run rollback, limited to the objects under a failed run's folder or the rows of a published run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelmill import layout
from channelmill.lake import Lake
from channelmill.model import RUN
from channelmill.operators.events import (
    parse_completion_events,
    get_terminal_log_records,
)
from channelmill.operators.frames import union_all
from channelmill.sinks.loads import LoadFolder
from channelmill.sinks.run_log import RunLog, build_log_records
from channelmill.sources.tables import read_table
from channelmill.workspace import materialize, run_in_parallel

SERVICE = "rollback"
OBJECT_LISTING = "object_listing"
DELETED_OBJECTS = "deleted_objects"

_OBJECT_KEY_COLUMNS = ["bucket_name", "object_key"]
_TARGET_KEY_COLUMNS = ["bucket_name", "prefix"]


def find_failed_workflows(logs: DataFrame) -> DataFrame:
    """Find runs whose latest terminal status is a transform failure. Crawl failures leave valid data and are excluded."""
    return (
        get_terminal_log_records(logs)
        .filter("message = 'job failed'")
        .select(F.col("correlation_id").alias("workflow"))
    )


def build_cleanup_requests(logs: DataFrame, events: DataFrame) -> DataFrame:
    """Return the bucket and `prefix` from each failed run's events; `prefix` is null if the bucket or path is missing."""
    bucket = F.col("detail.bucket_name")
    path = F.col("detail.processed_base_path")
    key = F.when(
        path.startswith(F.concat(bucket, F.lit("/"))),
        F.substr(path, F.length(bucket) + 2),
    ).otherwise(path)
    run_prefix = F.concat(
        F.substring_index(key, f"/{layout.PROCESSED_AREA}/", 1), F.lit("/")
    )
    payloads = parse_completion_events(events).select(
        F.col("correlation_id").alias("workflow"),
        bucket.alias("bucket_name"),
        F.when((bucket != "") & (path != ""), run_prefix).alias("prefix"),
    )
    return payloads.distinct().join(find_failed_workflows(logs), "workflow")


def join_objects_by_prefix(objects: DataFrame, targets: DataFrame) -> DataFrame:
    """Join objects to `targets` by bucket and key prefix. Each prefix must end with a slash.

    Comparing every key with every prefix would require a nested loop join. Instead, each key is truncated
    to each distinct prefix depth (usually just one) and matched with an equi-join.
    """
    depths = targets.select(
        F.collect_set(F.regexp_count("prefix", F.lit("/")))
    ).scalar()
    return (
        objects.withColumn("depths", depths)
        .withColumn("depth", F.explode("depths"))
        .withColumn("prefix", F.expr("substring_index(object_key, '/', depth) || '/'"))
        .filter(F.col("object_key").startswith(F.col("prefix")))
        .join(targets, _TARGET_KEY_COLUMNS)
        .drop("depths", "depth")
    )


def roll_back(folder: LoadFolder, requests: DataFrame, run_log: RunLog) -> None:
    """Move the objects matching `requests` from the stored listing to the deleted objects table.

    Both tables are updated in one commit. Requests without a prefix are logged and skipped.
    """
    has_prefix = F.col("prefix").isNotNull()
    targets = materialize(
        requests.filter(has_prefix)
        .groupBy(*_TARGET_KEY_COLUMNS)
        .agg(F.min("workflow").alias("workflow"))
    )
    with folder.load() as load:
        listing = folder.read(OBJECT_LISTING)
        objects_to_delete = (
            join_objects_by_prefix(listing, targets)
            .groupBy(*listing.columns)
            .agg(
                F.min(F.struct(F.col("workflow").alias("deleted_for"), "prefix")).alias(
                    "cause"
                )
            )
            .select(*listing.columns, "cause.*")
        )
        load.append(DELETED_OBJECTS, objects_to_delete)
        deleted_objects = load.written(DELETED_OBJECTS)
        load.replace(
            OBJECT_LISTING,
            listing.join(deleted_objects, _OBJECT_KEY_COLUMNS, "left_anti"),
        )

    deletion_counts = targets.join(
        deleted_objects.groupBy(*_TARGET_KEY_COLUMNS).count(),
        _TARGET_KEY_COLUMNS,
        "left",
    )
    target_fields = {name: F.col(name) for name in _TARGET_KEY_COLUMNS}
    run_log.append(
        build_log_records(
            deletion_counts,
            SERVICE,
            "INFO",
            "prefix cleaned",
            **target_fields,
            deleted_count=F.zeroifnull("count"),
        ),
        build_log_records(
            requests.filter(~has_prefix),
            SERVICE,
            "ERROR",
            "payload skipped",
            cause=F.lit("no bucket or path"),
        ),
    )


def rollback_failed_runs(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Delete the raw, report and processed objects of each failed run from the lake's copy of the listing.

    Returns every listed object with a `deleted` flag and the run that caused its deletion.
    """
    lake = Lake(spark, lake_dir)
    folder = lake.folder(OBJECT_LISTING)

    def copy_listing() -> None:
        objects = read_table(spark, data_dir, "lake_objects")
        if folder.has(DELETED_OBJECTS):
            objects = objects.join(
                folder.read(DELETED_OBJECTS), _OBJECT_KEY_COLUMNS, "left_anti"
            )
        with folder.load() as load:
            load.replace(OBJECT_LISTING, objects)

    requests_query = build_cleanup_requests(
        read_table(spark, data_dir, "run_logs"),
        read_table(spark, data_dir, "bus_events"),
    )
    requests, _ = run_in_parallel(
        spark, lambda: materialize(requests_query), copy_listing
    )
    roll_back(folder, requests, lake.log)
    return union_all(
        [folder.read(OBJECT_LISTING), folder.read(DELETED_OBJECTS)]
    ).select(
        *_OBJECT_KEY_COLUMNS,
        "size_bytes",
        F.col("deleted_for").isNotNull().alias("deleted"),
        "deleted_for",
    )


def withdraw_run(spark: SparkSession, lake_dir: str, workflow: str) -> DataFrame:
    """Atomically remove a published run from all processed and warehouse tables, keeping its reports and logs."""
    lake = Lake(spark, lake_dir)
    runs = materialize(
        lake.published.commits()
        .filter(F.col("workflow") == workflow)
        .select(*RUN)
        .distinct()
    )
    lake.published.withdraw(runs)
    lake.catalog.register(lake.published.folder)
    lake.log.append(build_log_records(runs, SERVICE, "INFO", "run withdrawn"))
    return runs


def unused_folders(spark: SparkSession, lake_dir: str) -> DataFrame:
    """List lake folders that are safe to delete because only superseded or abandoned loads wrote to them."""
    paths = [
        path
        for folder in Lake(spark, lake_dir).folders()
        for path in folder.unused_folders()
    ]
    return spark.createDataFrame(zip(paths), "path string")
