"""Exact medians of groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from channelmill.operators.sequences import build_ordered_groups
from channelmill.operators.skew import build_skew_predicate, lookup
from channelmill.workspace import materialize


def aggregate_with_median(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    median_col: str,
    *aggregates: Column,
) -> DataFrame:
    """Group by the non-null `keys` and compute `aggregates` plus the exact median of `value_col` as `median_col`.

    Spark's built-in median buffers a group's values in one task's memory, so it is only used for small groups.
    `df` is scanned more than once and should be cheap to read.
    """

    def aggregate_in_memory(small_df: DataFrame) -> DataFrame:
        return small_df.groupBy(*keys).agg(
            *aggregates, F.median(value_col).alias(median_col)
        )

    is_large = build_skew_predicate(df, keys)
    if is_large is None:
        return aggregate_in_memory(df)
    large_df = df.filter(is_large)
    totals = materialize(
        large_df.groupBy(*keys).agg(*aggregates, F.count(value_col).alias("_size"))
    )
    middle_values = _find_middle_values(
        large_df, keys, value_col, totals.select(*keys, "_size")
    )
    medians = middle_values.groupBy(*keys).agg(F.avg(value_col).alias(median_col))
    return aggregate_in_memory(df.filter(~is_large)).unionByName(
        totals.join(medians, list(keys), "left").drop("_size")
    )


def _find_middle_values(
    df: DataFrame, keys: Sequence[str], value_col: str, group_sizes: DataFrame
) -> DataFrame:
    """Return the one or two distinct values per group that have at most half of its values on either side."""
    value_counts = materialize(
        df.filter(F.col(value_col).isNotNull()).groupBy(*keys, value_col).count()
    )
    cumulative_counts = (
        build_ordered_groups(value_counts, keys, [value_col])
        .with_running_total(through=F.col("count"))
        .rows
    )
    return lookup(cumulative_counts, group_sizes, keys).filter(
        "2 * (through - count) <= _size AND 2 * through >= _size"
    )
