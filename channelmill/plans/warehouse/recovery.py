"""Resume interrupted loads and repair stored runs that contain invalid or duplicate rows."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelmill.functions.columns import total
from channelmill.lake import Lake
from channelmill.model import COMMENT, KINDS, RUN, RecordKind
from channelmill.operators.cleaning import (
    clean,
    clean_stored,
    has_required_columns,
    parse_published_at,
)
from channelmill.operators.frames import (
    get_distinct_runs,
    union_all,
    build_workflow_batch_filters,
)
from channelmill.operators.skew import lookup
from channelmill.sinks.deliveries import changed_runs
from channelmill.sinks.runs import RunTables
from channelmill.sources.tables import read_all_landed, read_landed
from channelmill.workspace import materialize

RESUMABLE_LOAD = "resumable_load"
STORED_COMMENTS = "stored_comments"


def iter_load_steps(
    tables: RunTables, landed: Mapping[RecordKind, DataFrame], batches: int
) -> Iterator[int]:
    """Clean and load the runs not yet committed to `tables`, in batches of whole runs.

    Yields the number of remaining batches after each table write. A batch is committed only after its last table
    is written, so stopping at any yield loses at most one batch of work and never exposes partial data to readers.
    Resuming requires no extra state from the interrupted load.
    """
    pending_runs = materialize(tables.uncommitted(get_distinct_runs(landed.values())))
    if tables.names() and pending_runs.isEmpty():
        return
    batch_filters = build_workflow_batch_filters(pending_runs, batches)
    for batch_number, batch_filter in enumerate(batch_filters, 1):
        runs = pending_runs.filter(batch_filter)
        with tables.replacing(runs) as load:
            for kind, df in landed.items():
                cleaned = clean_stored(df.filter(batch_filter), kind, runs)
                load.append(
                    kind.processed_table, cleaned.select(*kind.processed_columns)
                )
                yield len(batch_filters) - batch_number


def load_pending_runs(
    tables: RunTables, landed: Mapping[RecordKind, DataFrame], batches: int = 1
) -> None:
    """Start or resume a load and run it to completion."""
    for _ in iter_load_steps(tables, landed, batches):
        pass


def resume_interrupted_load(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    batches: int = 2,
    drill: bool = True,
) -> DataFrame:
    """Load all uncommitted runs, and return the final row and commit counts per run.

    If `drill` is set, simulate a failure by stopping after the first table of the last batch, then resume.
    In both cases, every run must be fully loaded and committed exactly once.
    """
    lake = Lake(spark, lake_dir)
    landed = read_all_landed(spark, data_dir)
    if drill:
        with closing(
            iter_load_steps(lake.run_tables(RESUMABLE_LOAD), landed, batches)
        ) as steps:
            for remaining_batches in steps:
                if remaining_batches == 0:
                    break

    tables = lake.run_tables(RESUMABLE_LOAD)
    load_pending_runs(tables, landed, 1 if drill else batches)

    stored = tables.read_together([kind.processed_table for kind in KINDS])
    sources = {
        **{f"{kind.name}_rows": stored[kind.processed_table] for kind in KINDS},
        "commits": tables.commits(),
    }
    return (
        union_all(
            df.select(*RUN, F.lit(name).alias("source")) for name, df in sources.items()
        )
        .groupBy(*RUN)
        .agg(*(F.count_if(F.col("source") == name).alias(name) for name in sources))
    )


def repair_dirty_runs(
    tables: RunTables, table_name: str, kind: RecordKind
) -> DataFrame:
    """Clean and overwrite runs with invalid or duplicate rows in a landed table; other runs are not rewritten.

    Returns `rows_before` and a `reprocessed` flag for each stored run.
    """
    version = tables.folder.version()
    stored = tables.read(table_name)
    valid_id = F.when(has_required_columns(kind), F.col(kind.id_column))
    run_stats = materialize(
        parse_published_at(stored)
        .groupBy(*RUN)
        .agg(
            (F.count_distinct(valid_id) < F.count("*")).alias("reprocessed"),
            F.count("*").alias("rows_before"),
        )
    )
    dirty_runs = run_stats.filter("reprocessed")
    if not dirty_runs.isEmpty():
        rows = lookup(stored, dirty_runs, RUN, "left_semi").withColumn(
            "time_text", F.col("published_at")
        )
        repaired = clean(rows, kind).withColumn("published_at", F.col("time_text"))
        with tables.replacing(dirty_runs, based_on=version) as load:
            load.append(table_name, repaired.select(*stored.columns))
    return run_stats


def reprocess_dirty_runs(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Load new and changed runs without cleaning, then reprocess those with invalid or duplicate rows."""
    lake = Lake(spark, lake_dir)
    landed = read_landed(spark, data_dir, COMMENT)
    tables = lake.run_tables(STORED_COMMENTS)
    with changed_runs(
        lake.keyed_table(f"{STORED_COMMENTS}_deliveries", RUN), landed
    ) as changed:
        tables.publish(
            changed, {STORED_COMMENTS: lookup(landed, changed, RUN, "left_semi")}
        )
    stats_before = repair_dirty_runs(tables, STORED_COMMENTS, COMMENT)
    rows_after = tables.read(STORED_COMMENTS).select(
        *RUN, "like_count", F.lit(True).alias("is_stored")
    )
    by_run = union_all([tables.commits(), stats_before, rows_after]).groupBy(*RUN)
    return by_run.agg(
        (F.count_if("reprocessed") > 0).alias("reprocessed"),
        total("rows_before").alias("rows_before"),
        F.count("is_stored").alias("rows_after"),
        total("like_count").alias("likes_after"),
    )
