"""Forward as-of matching of start events to finish events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelmill.functions.times import MICROS_PER_SECOND, micros_between
from channelmill.operators.sequences import build_ordered_groups


def first_finish_within(
    events: DataFrame,
    key: str,
    start_col: str,
    finish_col: str,
    max_seconds: int,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Return each start event with its key's earliest finish time 0 to `max_seconds` later, or null if none.

    `events` must be distinct rows: starts have a timestamp in `start_col` and finishes have one in `finish_col`.
    A range join would pair every start of a key with every finish, so a single pass in reverse time order
    backfills the nearest finish instead. `sized_by` is passed to `build_ordered_groups`.
    """
    keyed_df = events.withColumn(
        "_backwards", -F.unix_micros(F.coalesce(start_col, finish_col))
    )
    # Nulls sort first, so a finish is ordered before any starts with the same timestamp.
    order_by = list(dict.fromkeys(["_backwards", start_col, *events.drop(key).columns]))
    filled_df = (
        build_ordered_groups(keyed_df, [key], order_by, sized_by)
        .with_previous(_nearest=F.col(finish_col))
        .rows
    )
    matched_finish = F.when(
        micros_between(start_col, "_nearest") <= max_seconds * MICROS_PER_SECOND,
        F.col("_nearest"),
    )
    return (
        filled_df.filter(F.col(start_col).isNotNull())
        .withColumn(finish_col, matched_finish)
        .select(*events.columns)
    )
