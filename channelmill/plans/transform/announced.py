"""Event-driven transform that uses the input and output paths specified in completion events."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from channelmill import layout
from channelmill.files import HadoopPath
from channelmill.functions.json_lines import to_json_line
from channelmill.lake import Lake
from channelmill.model import KINDS, RUN
from channelmill.operators.events import (
    DEFAULT_BUCKET,
    build_completion_events,
    parse_completion_events,
    build_notification,
    run_requests,
)
from channelmill.operators.frames import union_all
from channelmill.plans.landing.files import restore_files
from channelmill.plans.transform.publishing import (
    CheckedRuns,
    checked_runs,
    commit_runs,
    normalize_artist_slugs,
)
from channelmill.sinks.keyed import KeyedTable
from channelmill.sinks.run_files import run_files, store_at, write_run_files
from channelmill.sources import part_reader
from channelmill.sources.landing import landed_rows
from channelmill.sources.named_files import list_named_files, read_named_files
from channelmill.sources.tables import read_table
from channelmill.workspace import materialize, staging, run_in_parallel

WORKFLOW_MESSAGES = "workflow_messages"
PENDING_REMOVALS = "pending_removals"

_PATH_FIELDS = [
    *(f"input_path_{kind.name}" for kind in KINDS),
    "report_base_path",
    "processed_base_path",
]


def get_message_table(lake: Lake) -> KeyedTable:
    return lake.keyed_table(WORKFLOW_MESSAGES, ["correlation_id"])


def build_workflow_messages(run_statuses: DataFrame) -> DataFrame:
    notification_columns = build_notification(
        F.col("status") == "published", "workflow", F.col("reason")
    )
    return run_statuses.withColumns(notification_columns).select(
        F.col("workflow").alias("correlation_id"), *notification_columns
    )


def transform_requests(
    lake: Lake, store: layout.Store, requests: DataFrame, made: DataFrame | None = None
) -> DataFrame:
    """Transform the runs in `requests` (one per `workflow`) and return the status of each.

    Reads only each run's three input paths. Writes rule outcomes under `report_base_path` and plain Parquet under
    `processed_base_path`, then publishes the same rows. An unreadable or unwritable path fails only its own run.
    A failed run retains no published or processed rows. Its folder is deleted if the run is in `made`, the runs
    whose folders this job created; otherwise its paths are recorded in the `pending_removals` table.
    """
    channel = F.regexp_extract("input_path_channel", "(?s)/channel=(.*?)/workflow=", 1)
    runs = normalize_artist_slugs(
        requests.select(
            channel.alias("channel"), "workflow", "artist_name_slug", *_PATH_FIELDS
        )
    )
    with staging(lake.spark) as stage:
        lines = stage(read_named_files(store, get_input_files(runs)))
        landed = {
            kind: landed_rows(lines.filter(F.col("fault").isNull()), kind)
            for kind in KINDS
        }
        with checked_runs(lake, landed, runs) as checked:
            checked = checked.failing(lines, "missing_input")
            checked = checked.failing(_write_reports(store, checked), "unwritable")
            output_paths = {
                kind: _below("processed_base_path", F.lit(kind.processed_table))
                for kind in KINDS
            }
            export_results = checked.export(store, output_paths, tolerant=True)
            if not export_results.filter(F.col("fault").isNotNull()).isEmpty():
                checked = checked.failing(export_results, "unwritable")
                checked.export(store, output_paths, tolerant=True)
            run_statuses = commit_runs(lake, checked)
            _roll_back(lake, store, checked.verdicts, made)
    return run_statuses


def get_input_files(runs: DataFrame) -> DataFrame:
    return union_all(
        run_files(runs, kind, path=F.col(f"input_path_{kind.name}")) for kind in KINDS
    )


def _below(base_path_column: str, name: Column) -> Column:
    return F.concat_ws("/", F.rtrim(base_path_column, F.lit("/")), name)


def _write_reports(store: layout.Store, checked: CheckedRuns) -> DataFrame:
    outcomes = checked.outcomes.drop("kind_no")
    runs_with_input = checked.verdicts.filter("status <> 'missing_input'").select(
        *RUN, "report_base_path"
    )
    lines = outcomes.join(runs_with_input, list(RUN)).withColumns(
        {
            "path": _below("report_base_path", F.col("kind")),
            "part": F.lit(0),
            "line_no": F.col("rule"),
            "content": F.concat(to_json_line(outcomes.columns), F.lit("\n")).cast(
                "binary"
            ),
        }
    )
    files = lines.select(*RUN, "kind", "path", F.lit(True).alias("expected"))
    return write_run_files(store, files, lines, tolerant=True)


def _roll_back(
    lake: Lake, store: layout.Store, run_statuses: DataFrame, made: DataFrame | None
) -> None:
    def remove_folders(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for filesystem, path in (
                store.run_folder(**run) for run in batch.to_pylist()
            ):
                if filesystem.get_file_info(path).type == fs.FileType.Directory:
                    filesystem.delete_dir(path)
            yield batch

    failed_runs = run_statuses.filter("status <> 'published'")
    if made is not None:
        runs_to_delete = made.join(failed_runs, list(RUN), "left_semi").repartition(
            *RUN
        )
        failed_runs = failed_runs.join(
            materialize(
                runs_to_delete.mapInArrow(remove_folders, runs_to_delete.schema)
            ),
            list(RUN),
            "left_anti",
        )
    pending_removals = failed_runs.select(
        "workflow", F.explode(F.array(*_PATH_FIELDS)).alias("path"), "reason"
    )
    lake.replace_runs(
        PENDING_REMOVALS, run_statuses, pending_removals, run_key=["workflow"]
    )


def transform_from_event_paths(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    workflow: str | None = None,
) -> DataFrame:
    """Restore archived lines to files, build completion events, and transform each run using its event's paths.

    Runs without a slug are `not_started`. Runs with `missing_input` or `rejected` by validation are rolled back.
    Each started run gets one notification. Returns each run's outcome, with counts of the input files and
    processed Parquet rows remaining in its folder.
    """
    lake = Lake(spark, lake_dir)
    store = store_at(spark, lake.landing_dir)
    lines = read_table(spark, data_dir, "landing_lines", workflow)
    archived_runs = materialize(lines.select(*RUN).distinct())
    new_folder_runs = materialize(
        archived_runs.mapInArrow(
            partial(part_reader.absent_folders, store), archived_runs.schema
        )
    )
    started_runs = read_table(spark, data_dir, "channel_runs", workflow).join(
        archived_runs, "workflow", "left_semi"
    )
    events, _ = run_in_parallel(
        spark,
        lambda: materialize(
            parse_completion_events(
                build_completion_events(started_runs, DEFAULT_BUCKET)
            )
        ),
        lambda: restore_files(lines, lake.landing_dir),
    )
    requests = run_requests(events).withColumnRenamed("correlation_id", "workflow")
    run_statuses = transform_requests(lake, store, requests, new_folder_runs)
    get_message_table(lake).upsert_changes(build_workflow_messages(run_statuses))

    event_inputs = events.selectExpr(
        "'' AS channel", "correlation_id AS workflow", "'' AS kind", "detail.input_keys"
    )
    raw_files = list_named_files(
        store, event_inputs.withColumn("path", F.explode("input_keys"))
    ).filter(F.col("fault").isNull())
    stored_counts = (
        union_all(
            [
                raw_files.select("workflow", "path").distinct(),
                _read_processed_rows(lake),
            ]
        )
        .groupBy("workflow")
        .agg(
            F.count("path").alias("raw_files"),
            *(
                F.count_if(F.col("table") == kind.processed_table).alias(
                    f"{kind.name}_rows"
                )
                for kind in KINDS
            ),
        )
    )
    status = F.col("status")
    outcome = F.when(status.isNull(), "not_started").when(
        status.isin("published", "missing_input"), status
    )
    run_summary = started_runs.join(
        run_statuses.select("workflow", "status"), "workflow", "left"
    ).join(stored_counts, "workflow", "left")
    return run_summary.select(
        "channel",
        F.col("workflow").alias("correlation_id"),
        outcome.otherwise("rejected").alias("outcome"),
        *(F.zeroifnull(name).alias(name) for name in stored_counts.columns[1:]),
    )


def _read_processed_rows(lake: Lake) -> DataFrame:
    """Scan the run folders with a plain Parquet reader and return the `workflow` and `table` of every row."""
    folders = (
        [lake.landing_dir] if HadoopPath(lake.spark, lake.landing_dir).exists() else []
    )
    reader = lake.spark.read.schema("workflow string")
    rows = reader.parquet(
        *folders, recursiveFileLookup=True, pathGlobFilter="*.parquet"
    )
    return rows.select(
        "workflow",
        F.split_part("_metadata.file_path", F.lit("/"), F.lit(-2)).alias("table"),
    )
