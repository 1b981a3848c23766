"""Clean, validate and publish runs. All writes to the processed and warehouse tables go through this module."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from channelmill import layout
from channelmill.lake import Lake
from channelmill.model import KINDS, RUN, RecordKind
from channelmill.operators.cleaning import clean
from channelmill.operators.frames import union_kinds, union_all
from channelmill.operators.gathering import (
    BUCKET_COL,
    BucketingPlan,
    can_broadcast,
    plan_gathering,
)
from channelmill.operators.quality import evaluate_quality_gate
from channelmill.plans.quality.gate import SERVICE, evaluate_kinds, report_outcomes
from channelmill.settings import LINES_PER_FILE
from channelmill.sinks import warehouse
from channelmill.sinks.loads import Load
from channelmill.sinks.run_files import run_files, store_at, write_run_files
from channelmill.sinks.run_log import build_log_records
from channelmill.workspace import (
    run_named_in_parallel,
    materialize,
    staging,
    run_in_parallel,
)

RUN_OUTCOMES = "run_outcomes"

_ROW_COUNT_COLUMNS = {kind.name: f"{kind.name}_rows" for kind in KINDS}
_ROUTING_COLUMNS = ("artist_name_slug", "ingested_at")

# Takes the landed rows of a record kind and returns the cleaned rows.
CleaningFunction = Callable[[DataFrame, RecordKind], DataFrame]


@dataclass(frozen=True)
class CheckedRuns:
    """Validation results for a batch of runs: staged `cleaned` rows, rule `outcomes` and per-run `verdicts`.

    If there are too many runs to broadcast, `gatherings` holds the bucketing plan used to shuffle each record kind.
    """

    cleaned: Mapping[RecordKind, DataFrame]
    outcomes: DataFrame
    verdicts: DataFrame
    gatherings: Mapping[RecordKind, BucketingPlan]

    @property
    def are_few(self) -> bool:
        """Whether the verdicts are small enough for a broadcast join, which avoids shuffling the rows."""
        return not self.gatherings

    def accepted(self, kind: RecordKind, *verdict_cols: Column | str) -> DataFrame:
        """Return the cleaned rows of runs that passed validation, joined with `verdict_cols`."""
        passed_runs = self.verdicts.filter("status = 'published'").select(
            *RUN, *verdict_cols
        )
        if self.are_few:
            return self.cleaned[kind].join(F.broadcast(passed_runs), list(RUN))
        return (
            self.gatherings[kind].meet(self.cleaned[kind], passed_runs).drop(BUCKET_COL)
        )

    def failing(self, files: DataFrame, status: str) -> CheckedRuns:
        """Return a copy with `status` set on every run that has a `fault` in `files`."""
        errors = (
            files.filter(F.col("fault").isNotNull())
            .groupBy(*RUN)
            .agg(F.min("fault").alias("fault"))
        )
        updated_cols = {
            "status": F.when(F.col("fault").isNull(), F.col("status")).otherwise(
                status
            ),
            "reason": F.coalesce("fault", "reason"),
        }
        verdicts = (
            self.verdicts.join(errors, list(RUN), "left")
            .withColumns(updated_cols)
            .drop("fault")
        )
        return replace(self, verdicts=materialize(verdicts))

    def export(
        self,
        store: layout.Store,
        folders: Mapping[RecordKind, Column],
        tolerant: bool = False,
    ) -> DataFrame:
        """Overwrite each run's plain Parquet folders with its published rows, even if it has none."""
        spark = self.verdicts.sparkSession

        def export_kind(kind: RecordKind) -> DataFrame:
            num_parts = F.ceil(
                F.col(_ROW_COUNT_COLUMNS[kind.name]) / LINES_PER_FILE.get(spark)
            )
            rows = self.accepted(
                kind, folders[kind].alias("path"), num_parts.alias("parts")
            ).withColumns(
                {
                    "kind": F.lit(kind.name),
                    "part": F.pmod(F.xxhash64(kind.id_column), F.col("parts")),
                    "line_no": F.col(kind.id_column),
                    "content": F.struct(*kind.processed_columns),
                }
            )
            files = run_files(
                self.verdicts, kind, F.col("status") == "published", path=folders[kind]
            )
            return write_run_files(store, files, rows, tolerant)

        return union_all(
            run_in_parallel(spark, *(partial(export_kind, kind) for kind in KINDS))
        )


def publish_runs(
    lake: Lake,
    landed: Mapping[RecordKind, DataFrame],
    runs: DataFrame,
    cleaning: CleaningFunction = clean,
) -> DataFrame:
    """Publish the `runs` whose `landed` rows pass all checks, and return the outcome of every run.

    `runs` must have one row per run in `landed`, including its `artist_name_slug`. An optional `ingested_at`
    column sets the run's load date, overriding the row-level timestamps.
    """
    routing_cols = [name for name in _ROUTING_COLUMNS if name in runs.columns]
    with checked_runs(
        lake, landed, runs.select(*RUN, *routing_cols), cleaning
    ) as checked:
        return commit_runs(lake, checked)


def publish_cleaned(
    lake: Lake, cleaned: Mapping[RecordKind, DataFrame], runs: DataFrame
) -> DataFrame:
    """Like `publish_runs`, but for rows that are already cleaned and stored. Load dates come from `runs`."""
    with staging(lake.spark) as stage:
        started_runs = _log_runs(
            lake, stage(runs.select(*RUN, *_ROUTING_COLUMNS)), "started"
        )
        return commit_runs(lake, _check_runs(lake, cleaned, started_runs, stage))


@contextmanager
def checked_runs(
    lake: Lake,
    landed: Mapping[RecordKind, DataFrame],
    runs: DataFrame,
    cleaning: CleaningFunction = clean,
) -> Iterator[CheckedRuns]:
    """Clean and validate `runs` and write their quality reports. The verdicts retain the columns of `runs`.

    The cleaned rows are staged once for the lifetime of the context, so every table receives exactly the rows
    that were validated.
    """
    spark = lake.spark
    with staging(spark) as stage:

        def clean_and_stage(kind: RecordKind) -> DataFrame:
            return stage(
                cleaning(landed[kind], kind).drop(
                    "line_no", *set(runs.columns) - set(RUN)
                )
            )

        steps = {kind: partial(clean_and_stage, kind) for kind in landed}
        cleaned, started_runs = run_in_parallel(
            spark,
            lambda: run_named_in_parallel(spark, steps),
            lambda: _log_runs(lake, stage(runs), "started"),
        )
        yield _check_runs(lake, cleaned, started_runs, stage)


def _log_runs(lake: Lake, runs: DataFrame, message: str) -> DataFrame:
    lake.log.append(build_log_records(runs, SERVICE, "INFO", message))
    return runs


def _check_runs(
    lake: Lake,
    cleaned: Mapping[RecordKind, DataFrame],
    runs: DataFrame,
    stage: Callable[[DataFrame], DataFrame],
) -> CheckedRuns:
    planners = {
        kind: partial(plan_gathering, df, kind.id_column)
        for kind, df in cleaned.items()
    }
    bucketing_plans = (
        {} if can_broadcast(runs) else run_named_in_parallel(lake.spark, planners)
    )
    bucketed = {
        kind: plan.gather(cleaned[kind]) for kind, plan in bucketing_plans.items()
    }
    outcomes, null_checked, _ = run_in_parallel(
        lake.spark,
        lambda: stage(
            evaluate_kinds(bucketed, runs, [BUCKET_COL])
            if bucketed
            else evaluate_kinds(cleaned, runs)
        ),
        lambda: stage(_with_null_violation(runs, cleaned)),
        lambda: _log_runs(lake, runs, "read, typed and cleaned"),
    )
    verdicts, _ = run_in_parallel(
        lake.spark,
        lambda: stage(_build_verdicts(null_checked, outcomes)),
        lambda: report_outcomes(lake, outcomes, "cleaned"),
    )
    return CheckedRuns(cleaned, outcomes, verdicts, bucketing_plans)


def commit_runs(lake: Lake, checked: CheckedRuns) -> DataFrame:
    """Atomically replace the checked runs' published data with their accepted rows, and return the stored verdicts.

    A failed run is committed with no rows, which also unpublishes the rows of any earlier attempt. The copy in the
    lake's `processed_dir` is written after the commit; if the job is interrupted in between, a rerun completes it.
    """
    verdicts = checked.verdicts.select(
        *RUN, "artist_name_slug", "status", "reason", *_ROW_COUNT_COLUMNS.values()
    )
    routing_cols = [
        name for name in _ROUTING_COLUMNS if name in checked.verdicts.columns
    ]

    def write_kind(kind: RecordKind, load: Load) -> None:
        def load_warehouse(df: DataFrame) -> None:
            load.append(
                warehouse.table_name(kind),
                warehouse.to_warehouse_rows(df, kind),
                [warehouse.INGEST_DATE],
            )

        accepted = checked.accepted(kind, *routing_cols).select(
            *kind.processed_columns, *_ROUTING_COLUMNS
        )
        if checked.are_few:
            run_in_parallel(
                lake.spark,
                lambda: load.append(kind.processed_table, accepted),
                lambda: load_warehouse(accepted),
            )
        else:
            # Run the shuffle join only once: write the processed files with the routing columns,
            # then load the warehouse from those files.
            load.append(
                kind.processed_table,
                accepted.sortWithinPartitions("channel", kind.id_column),
            )
            load_warehouse(load.written(kind.processed_table))
        load.narrow(kind.processed_table, kind.processed_columns)

    writers = [
        *(partial(write_kind, kind) for kind in KINDS),
        lambda load: load.append(RUN_OUTCOMES, verdicts),
    ]
    row_counts = {name: F.col(name) for name in _ROW_COUNT_COLUMNS.values()}
    stored, _ = run_in_parallel(
        lake.spark,
        lambda: lake.published.publish_by(verdicts, writers).written(RUN_OUTCOMES),
        lambda: lake.log.append(
            build_log_records(
                verdicts, SERVICE, "INFO", "quality checked", **row_counts
            )
        ),
    )
    if lake.processed_dir is not None:
        run_id = F.sha2(F.to_json(F.struct(*RUN)), 256).substr(1, 32)
        folders = {
            kind: F.concat(F.lit(f"bucket/{kind.processed_table}/run="), run_id)
            for kind in KINDS
        }
        checked.export(store_at(lake.spark, lake.processed_dir), folders)
    run_in_parallel(
        lake.spark,
        lambda: lake.catalog.register(lake.published.folder),
        lambda: _log_final_statuses(lake, stored),
    )
    return stored


def _with_null_violation(
    runs: DataFrame, cleaned: Mapping[RecordKind, DataFrame]
) -> DataFrame:
    """Add `null_column`, naming a required warehouse column that contains nulls in the run, if any.

    The warehouse is stricter than the quality rules, which allow null timestamps in 10% of channel rows.
    """
    nulls = union_all(
        warehouse.find_null_violations(df, kind) for kind, df in cleaned.items()
    ).groupBy(*RUN)
    return runs.join(
        nulls.agg(F.min(F.concat_ws(".", "kind", "column_name")).alias("null_column")),
        list(RUN),
        "left",
    )


def _build_verdicts(runs: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return each run's `status`, its rejection `reason` if any, and its cleaned row count per record kind."""
    counts = [
        F.max(F.when(F.col("kind") == kind, F.col("row_count"))).alias(name)
        for kind, name in _ROW_COUNT_COLUMNS.items()
    ]
    reason = F.coalesce(
        F.concat(F.lit("quality rules failed for "), "first_failed_kind"),
        F.concat(F.lit("required column is null: "), "null_column"),
        F.when(F.col("artist_name_slug").isNull(), "no artist to load the run for"),
    )
    status = (
        F.when(~F.col("passed"), "failed_quality")
        .when(reason.isNotNull(), "refused")
        .otherwise("published")
    )
    return (
        runs.join(evaluate_quality_gate(outcomes, *counts), list(RUN))
        .withColumns({"status": status, "reason": reason})
        .select(*runs.columns, "status", "reason", *_ROW_COUNT_COLUMNS.values())
        .drop("null_column")
    )


def _log_final_statuses(lake: Lake, verdicts: DataFrame) -> None:
    is_published = F.col("status") == "published"
    lake.log.append(
        build_log_records(verdicts.filter(is_published), SERVICE, "INFO", "finished"),
        build_log_records(
            verdicts.filter(~is_published),
            SERVICE,
            "ERROR",
            "failed",
            cause=F.col("reason"),
        ),
    )


def normalize_artist_slugs(runs: DataFrame) -> DataFrame:
    """Replace empty artist slugs with null, since they cannot be used for routing."""
    return runs.withColumn("artist_name_slug", F.nullif("artist_name_slug", F.lit("")))


def read_warehouse_rows(lake: Lake) -> DataFrame:
    """Return the run key, artist, ingest date and `kind` of every warehouse row."""
    tables = lake.published.read_together(
        [warehouse.table_name(kind) for kind in KINDS]
    )
    columns = [*RUN, "artist_name_slug", warehouse.INGEST_DATE]
    return union_kinds(
        {kind: df.select(*columns) for kind, df in zip(KINDS, tables.values())}
    )
