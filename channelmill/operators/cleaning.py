"""Clean landed rows: parse types, drop rows with a null required column, then deduplicate by key.

The order matters. Filtering before deduplicating keeps an older valid row when a newer one is malformed.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from channelmill.functions.columns import any_of, evaluate_once
from channelmill.functions.durations import total_seconds
from channelmill.functions.times import parse_time
from channelmill.model import RUN, RecordKind
from channelmill.operators.gathering import apply_by_record
from channelmill.operators.ranking import latest_per_key
from channelmill.operators.sequences import OrderedGroups, build_ordered_groups

# Duplicates usually share `published_at`, so `line_no` is a deterministic tie-breaker: the later line is kept.
WITHIN_RUN_ORDER = ("published_at", "line_no")
CROSS_RUN_ORDER = ("ingested_at", "workflow", *WITHIN_RUN_ORDER)

# Chronological order of runs. Workflow ids are not time-ordered and only break ties.
RUN_ORDER = ("ingested_at", "workflow")


def parse_published_at(landed: DataFrame) -> DataFrame:
    """Parse `published_at` into a timestamp. Unparseable values become null."""
    return landed.withColumn("published_at", evaluate_once(parse_time("published_at")))


def with_total_seconds(df: DataFrame) -> DataFrame:
    """Add `total_seconds` if `df` has a `duration` column."""
    return (
        df.withColumn("total_seconds", total_seconds(F.col("duration")))
        if "duration" in df.columns
        else df
    )


def has_required_columns(kind: RecordKind) -> Column:
    """Return a predicate that is true when all required columns of a parsed row are non-null."""
    return ~any_of(F.col(name).isNull() for name in kind.required)


def get_valid_rows(landed: DataFrame, kind: RecordKind) -> DataFrame:
    """Return the valid parsed rows, including duplicates."""
    return parse_published_at(landed).filter(has_required_columns(kind))


def clean(
    landed: DataFrame, kind: RecordKind, within: Sequence[str] = RUN
) -> DataFrame:
    """Return the processed rows of a kind: the latest valid row for each id in each run."""
    # Spark sorts by the key, and this column order keeps a record's snapshots adjacent.
    key_cols = [*within[:-1], kind.id_column, *within[-1:]]
    return with_total_seconds(
        latest_per_key(get_valid_rows(landed, kind), key_cols, WITHIN_RUN_ORDER)
    )


def clean_stored(
    landed: DataFrame, kind: RecordKind, runs: DataFrame | None = None
) -> DataFrame:
    """Apply `clean` to a stored table, or only the given distinct `runs`. Counts rows first and shuffles far less."""
    run_keys = None if runs is None else runs.select(*RUN)
    return apply_by_record(
        landed,
        kind.id_column,
        lambda df, partition_cols: clean(df, kind, [*partition_cols, *RUN]),
        run_keys,
    )


def deduplicate_with_totals(
    landed: DataFrame, kind: RecordKind, *totals: Column
) -> DataFrame:
    """Deduplicate as `clean` does and, in the same pass, aggregate `totals` over all rows.

    Returns one row per run and id, with the retained record in `winner`. A run's invalid rows are
    aggregated into a single row with a null `winner`.
    """
    parsed = parse_published_at(landed)
    groups = parsed.groupBy(
        *RUN,
        F.when(has_required_columns(kind), F.col(kind.id_column)).alias("usable_id"),
    )
    latest_record = F.max_by(
        F.when(has_required_columns(kind), F.struct(*kind.fields)),
        F.struct(*WITHIN_RUN_ORDER),
    )
    return groups.agg(latest_record.alias("winner"), *totals).drop("usable_id")


def get_deduplicated_rows(aggregated: DataFrame) -> DataFrame:
    """Extract the processed rows from the result of `deduplicate_with_totals`."""
    return with_total_seconds(
        aggregated.filter(F.isnotnull("winner")).select(*RUN, "winner.*")
    )


def clean_all(landed: Mapping[RecordKind, DataFrame]) -> dict[RecordKind, DataFrame]:
    return {kind: clean(df, kind) for kind, df in landed.items()}


def get_snapshots(landed: DataFrame, kind: RecordKind) -> DataFrame:
    """Return one snapshot per record and workflow. Sorting by `RUN_ORDER` gives each record's history."""
    return clean(landed, kind, within=["workflow"])


def get_histories(
    landed: DataFrame, kind: RecordKind, last_in: str | None = None
) -> OrderedGroups:
    """Return each record's snapshots in time order. If `last_in` names a period column, keep the latest per period."""

    def deduplicate_snapshots(df: DataFrame) -> DataFrame:
        snapshots = latest_per_key(df, [kind.id_column, "workflow"], WITHIN_RUN_ORDER)
        return (
            snapshots
            if last_in is None
            else latest_per_key(snapshots, [kind.id_column, last_in], RUN_ORDER)
        )

    rows_with_id = landed.filter(F.col(kind.id_column).isNotNull())
    return build_ordered_groups(
        get_valid_rows(rows_with_id, kind),
        [kind.id_column],
        RUN_ORDER,
        sized_by=rows_with_id,
        thin=deduplicate_snapshots,
    )


def current_rows(landed: DataFrame, kind: RecordKind) -> DataFrame:
    """Return the latest valid version of each record across all runs."""
    return with_total_seconds(
        latest_per_key(get_valid_rows(landed, kind), [kind.id_column], CROSS_RUN_ORDER)
    )
