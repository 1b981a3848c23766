"""Compact the many small files produced by incremental loads into a few large ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from channelmill.functions.columns import total
from channelmill.functions.times import utc_week
from channelmill.lake import Lake
from channelmill.model import RUN, VIDEO
from channelmill.operators.cleaning import clean_stored
from channelmill.operators.frames import union_all, build_workflow_batch_filters
from channelmill.operators.skew import lookup
from channelmill.settings import ROWS_PER_FILE, TARGET_FILE_BYTES
from channelmill.sinks.deliveries import changed_runs
from channelmill.sinks.loads import LOAD_ID
from channelmill.sinks.runs import COMMITS, RunTables
from channelmill.sources.tables import read_landed
from channelmill.workspace import materialize

WEEKLY_VIDEOS = "weekly_videos"


class CompactionError(RuntimeError):
    """Raised when the compacted rows do not match the original rows. The original files remain in use."""


def _compute_partition_stats(
    df: DataFrame, partition_col: str, columns: list[str]
) -> DataFrame:
    """Return the file count, size in bytes, row count and order-independent checksum of each partition."""
    file_stats = df.groupBy(partition_col, "file_path", "file_size").agg(
        F.count("*").alias("rows"), F.bit_xor(F.xxhash64(*columns)).alias("checksum")
    )
    return file_stats.groupBy(partition_col).agg(
        F.count("*").alias("files"),
        F.sum("file_size").alias("bytes"),
        F.sum("rows").alias("rows"),
        F.bit_xor("checksum").alias("checksum"),
    )


def _target_file_count(spark: SparkSession) -> Column:
    """Return the target number of files for a partition, based on its size and row count.

    Size alone is not enough: highly compressible rows would overload a task long before they fill a file.
    """
    files_by_bytes = F.col("bytes") / TARGET_FILE_BYTES.get(spark)
    files_by_rows = F.col("rows") / ROWS_PER_FILE.get(spark)
    return F.ceil(
        F.greatest(files_by_bytes, F.least(files_by_rows, 4 * files_by_bytes))
    )


def compact_partitions(
    tables: RunTables, table_name: str, partition_col: str
) -> DataFrame:
    """Compact partitions that exceed their target file count, and return every partition's previous file count.

    `partition_col` must be part of the tables' run key. The new files replace the old ones atomically, and only
    after row counts and checksums are verified, so an interruption never loses or duplicates rows.
    """
    version = tables.folder.version()
    stored = tables.read(table_name, with_files=True)
    columns = stored.drop("file_path", "file_size").columns
    target_files = _target_file_count(stored.sparkSession)
    old_stats = materialize(
        _compute_partition_stats(stored, partition_col, columns).withColumn(
            "wanted", target_files
        )
    )
    fragmented = old_stats.filter("files > wanted")
    num_files = fragmented.agg(F.sum("wanted")).first()[0]
    if num_files:
        # The global window sees one row per table partition, far less than the file listing Spark holds for the scan.
        file_offset = (
            F.sum("wanted").over(Window.orderBy(partition_col)) - F.col("wanted")
        ).alias("first_file")
        df = stored.join(
            F.broadcast(fragmented.select(partition_col, "wanted", file_offset)),
            partition_col,
        )
        # Use one task per output file; hash partitioning would assign several files to some tasks.
        file_id = (F.col("first_file") + F.pmod(F.xxhash64(*columns), "wanted")).cast(
            "int"
        )
        compacted = (
            df.repartitionById(num_files, file_id)
            .select(*columns)
            .sortWithinPartitions(partition_col, *RUN)
        )
        # Include runs with no rows, which would otherwise keep referencing the old loads.
        runs = tables.commits().join(
            F.broadcast(fragmented.select(partition_col)), partition_col
        )
        with tables.replacing(runs, based_on=version) as load:
            load.append(table_name, compacted, [partition_col])
            new_stats = _compute_partition_stats(
                load.written(table_name, with_files=True), partition_col, columns
            )
            if not fragmented.join(
                new_stats, [partition_col, "rows", "checksum"], "left_anti"
            ).isEmpty():
                raise CompactionError(table_name)
    return old_stats.select(partition_col, "files")


def compact_processed_videos(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None, loads: int = 3
) -> DataFrame:
    """Load videos from new and changed runs in batches, compact the weekly partitions, and return per-week stats."""
    lake = Lake(spark, lake_dir)
    tables = lake.run_tables(WEEKLY_VIDEOS, [*RUN, "week_start"])
    landed = read_landed(spark, data_dir, VIDEO).withColumn(
        "week_start", utc_week("ingested_at")
    )
    with changed_runs(
        lake.keyed_table(f"{WEEKLY_VIDEOS}_deliveries", RUN), landed
    ) as changed:
        # A changed run must also be removed from weekly partitions where it no longer has rows.
        existing_commits = (
            [tables.commits().join(changed, list(RUN), "left_semi")]
            if tables.names()
            else []
        )
        for batch_filter in build_workflow_batch_filters(changed, loads):
            batch, runs = landed.filter(batch_filter), changed.filter(batch_filter)
            cleaned = clean_stored(batch, VIDEO, runs).select(
                *VIDEO.processed_columns, "week_start"
            )
            incoming_keys = lookup(
                batch.select(*tables.run_key).distinct(), runs, RUN, "left_semi"
            )
            keys_to_replace = union_all([incoming_keys, *existing_commits]).filter(
                batch_filter
            )
            tables.publish(
                keys_to_replace, {WEEKLY_VIDEOS: cleaned}, partition_by="week_start"
            )

    files_before = compact_partitions(tables, WEEKLY_VIDEOS, "week_start")
    by_week = tables.read(WEEKLY_VIDEOS, with_files=True).groupBy("week_start")
    # Count the high-cardinality video IDs separately from runs and files, so they are shuffled once, not three times.
    video_stats = by_week.agg(
        F.count("*").alias("row_count"),
        F.count_distinct("video_id").alias("video_count"),
        total("view_count").alias("view_sum"),
    )
    run_and_file_counts = by_week.agg(
        F.count_distinct("workflow").alias("run_count"),
        F.count_distinct("file_path").alias("files_after"),
    )
    return (
        video_stats.join(run_and_file_counts, "week_start")
        .join(files_before.withColumnRenamed("files", "files_before"), "week_start")
        .select(
            "week_start",
            "row_count",
            "run_count",
            "video_count",
            "view_sum",
            "files_before",
            "files_after",
        )
    )


def fold_published_loads(
    spark: SparkSession, lake_dir: str, first_load: int = 1
) -> DataFrame:
    """Compact the published loads from `first_load` onward into one, and return the run count per remaining load.

    Small recent loads are compacted automatically as they accumulate; this compacts loads of any size on demand.
    Row contents are unchanged.
    """
    lake = Lake(spark, lake_dir)
    lake.published.rewrite(
        [n for n in lake.published.folder.tables()[COMMITS].loads if n >= first_load]
    )
    lake.catalog.register(lake.published.folder)
    return lake.published.commits().groupBy(LOAD_ID).agg(F.count("*").alias("runs"))
