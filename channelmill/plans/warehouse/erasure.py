"""Hard-delete failed runs, and content that is no longer on the platform, from stored tables.

Both operations rewrite the affected loads so that no table file retains the deleted rows. Old load folders are removed
if the current job wrote them. Folders from earlier jobs are logged and can be listed with `unused_folders`.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelmill.functions.times import MICROS_PER_DAY, parse_time
from channelmill.lake import Lake
from channelmill.model import COMMENT, KINDS, RUN, VIDEO, RecordKind
from channelmill.operators.cleaning import clean_stored
from channelmill.operators.frames import union_kinds, union_all
from channelmill.operators.skew import lookup
from channelmill.plans.operations.rollback import SERVICE, find_failed_workflows
from channelmill.plans.transform.publishing import read_warehouse_rows
from channelmill.plans.warehouse.loading import load_landed_runs
from channelmill.sinks import warehouse
from channelmill.sinks.deliveries import changed_runs
from channelmill.sinks.loads import LOAD_ID
from channelmill.sinks.run_log import build_log_records
from channelmill.sinks.runs import RunTables
from channelmill.sources.tables import read_landed, read_table
from channelmill.workspace import materialize, staging

SNAPSHOTS = "snapshots"
SNAPSHOT_TABLES = {VIDEO: "video_snapshots", COMMENT: "comment_snapshots"}

logger = logging.getLogger(__name__)


def _count_stored_rows(
    tables: RunTables, table_names: Mapping[RecordKind, str], count_col: str
) -> DataFrame:
    stored = tables.read_together(list(table_names.values()))
    rows = union_kinds(
        {kind: stored[name].select(*RUN) for kind, name in table_names.items()}
    )
    return rows.groupBy(*RUN, "kind").agg(F.count("*").alias(count_col))


def _vacuum_old_loads(lake: Lake, tables: RunTables) -> None:
    lake.catalog.register(tables.folder)
    if remaining := tables.folder.remove_own_unused():
        logger.warning(
            "Erased rows may remain in %d unused folders of earlier jobs, such as %s",
            len(remaining),
            remaining[0],
        )


def withdraw_failures(spark: SparkSession, data_dir: str, lake_dir: str) -> DataFrame:
    """Remove every run whose latest terminal event is `job failed` from previously published tables.

    Returns a `withdrawn` flag and before/after row counts for each published run and record kind.
    """
    return _unpublish_failed_runs(Lake(spark, lake_dir), data_dir)


def withdraw_failed_runs(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Publish the landed runs, then remove those whose job failed from the processed and warehouse tables.

    The first commit soft-deletes them from all tables atomically, and a second rewrites the affected loads. Their
    reports and logs are retained. Returns the same summary as `withdraw_failures`.
    """
    lake = Lake(spark, lake_dir)
    load_landed_runs(lake, data_dir)
    return _unpublish_failed_runs(lake, data_dir)


def _unpublish_failed_runs(lake: Lake, data_dir: str) -> DataFrame:
    tables = lake.published
    table_names = {kind: warehouse.table_name(kind) for kind in KINDS}
    failed = find_failed_workflows(
        read_table(lake.spark, data_dir, "run_logs")
    ).withColumn("withdrawn", F.lit(True))
    count_exprs = [
        F.count_if(F.col("kind") == kind.name).alias(f"{kind.name}_rows")
        for kind in KINDS
    ]
    counts_before = read_warehouse_rows(lake).groupBy(*RUN).agg(*count_exprs)
    counts_before = materialize(
        counts_before.join(failed, "workflow", "left").fillna({"withdrawn": False})
    )
    failed_runs = counts_before.filter("withdrawn")
    if not failed_runs.isEmpty():
        tables.withdraw(failed_runs)
        deleted_counts = {
            f"deleted_{kind.name}_rows": F.col(f"{kind.name}_rows") for kind in KINDS
        }
        lake.log.append(
            build_log_records(
                failed_runs, SERVICE, "INFO", "run withdrawn", **deleted_counts
            )
        )
    tables.rewrite(tables.loads_with_replaced_rows(), arrange=warehouse.sorted_in_place)
    _vacuum_old_loads(lake, tables)

    counts = F.create_map(
        *(
            column
            for kind in KINDS
            for column in (F.lit(kind.name), F.col(f"{kind.name}_rows"))
        )
    )
    return (
        counts_before.select(
            *RUN, "withdrawn", F.explode(counts).alias("kind", "rows_before")
        )
        .join(
            _count_stored_rows(tables, table_names, "rows_after"),
            [*RUN, "kind"],
            "left",
        )
        .fillna({"rows_after": 0})
    )


def purge_before(tables: RunTables, cutoff_micros: int) -> None:
    """Delete all snapshots of videos and comments last ingested before the cutoff, in a single commit."""
    version = tables.folder.version()
    stored = tables.current_rows(list(SNAPSHOT_TABLES.values()))
    with staging(tables.folder.spark) as stage:
        expired_ids = {}
        for kind, name in SNAPSHOT_TABLES.items():
            by_id = stored[name].groupBy(kind.id_column)
            by_id = by_id.agg(
                F.max("ingested_at").alias("last_seen_at"),
                F.collect_set(LOAD_ID).alias("loads"),
            )
            expired_ids[name] = stage(
                by_id.filter(F.unix_micros("last_seen_at") < cutoff_micros)
            )

        def drop_expired(name: str, df: DataFrame) -> DataFrame:
            return lookup(
                df, expired_ids[name], expired_ids[name].columns[0], "left_anti"
            ).select(*df.columns)

        affected_loads = (
            union_all(ids.select(F.explode("loads")) for ids in expired_ids.values())
            .distinct()
            .collect()
        )
        tables.rewrite(
            {*(n for (n,) in affected_loads), *tables.loads_with_replaced_rows()},
            drop_expired,
            based_on=version,
        )


def purge_vanished_content(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    days: int = 30,
    cutoff: str | None = None,
) -> DataFrame:
    """Load the runs' cleaned videos and comments, then purge those not seen in any run since the cutoff.

    `cutoff` is an ISO-8601 timestamp that defaults to `days` before the latest stored row. Content seen since then
    retains its full history. Existing runs are reloaded only if they changed, so a rerun does not restore purged rows.
    Returns the original, deleted and remaining row counts for each run and record kind.
    """
    lake = Lake(spark, lake_dir)
    table_names = SNAPSHOT_TABLES
    tables = lake.run_tables(SNAPSHOTS)
    landed = {kind: read_landed(spark, data_dir, kind) for kind in table_names}
    with changed_runs(
        lake.keyed_table(f"{SNAPSHOTS}_deliveries", RUN), union_kinds(landed)
    ) as runs:
        cleaned = {kind: clean_stored(df, kind, runs) for kind, df in landed.items()}
        tables.publish(
            runs,
            {
                table_names[k]: df.select(*k.processed_columns, "ingested_at")
                for k, df in cleaned.items()
            },
        )

    counts_before = materialize(_count_stored_rows(tables, table_names, "rows_before"))
    ingest_times = union_all(
        df.select("ingested_at")
        for df in tables.read_together(list(table_names.values())).values()
    )
    default_cutoff = (
        F.zeroifnull(F.unix_micros(F.max("ingested_at"))) - days * MICROS_PER_DAY
    )
    cutoff_micros = ingest_times.agg(
        default_cutoff if cutoff is None else F.unix_micros(parse_time(F.lit(cutoff)))
    ).first()[0]
    if cutoff_micros is None:
        raise ValueError(f"cutoff is not an ISO-8601 time: {cutoff!r}")
    purge_before(tables, cutoff_micros)
    _vacuum_old_loads(lake, tables)

    counts = counts_before.join(
        _count_stored_rows(tables, table_names, "rows_after"), [*RUN, "kind"], "left"
    ).fillna({"rows_after": 0})
    return counts.selectExpr(
        *RUN,
        "kind",
        "rows_before",
        "rows_before - rows_after AS rows_deleted",
        "rows_after",
    )
