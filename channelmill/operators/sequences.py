"""Window functions over ordered groups that avoid sorting a skewed group in a single task."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from channelmill.operators.skew import (
    repartition_by_row_count,
    detect_skew,
    estimate_num_partitions,
)
from channelmill.settings import SHUFFLE_TASKS
from channelmill.workspace import materialize

_SLICE_COL = "_slice"


def build_ordered_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    sized_by: DataFrame | None = None,
    thin: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> OrderedGroups:
    """Group `df` by the non-null `keys`, sorting each group ascending by `order_by`, which must have no ties.

    Small groups use regular windows. Large groups are range-partitioned on `keys` and `order_by` into consecutive,
    evenly sized slices and materialized with their slice ID. In both cases the task count scales with the row count.

    `sized_by` is an optional cheaper DataFrame for skew detection, whose groups must be at least as large. `thin`
    can first drop rows within each group, e.g. to deduplicate; for small groups it needs no extra shuffle.
    """
    is_large, row_count = detect_skew(df if sized_by is None else sized_by, keys)
    if is_large is None:
        return OrderedGroups(
            list(keys),
            list(order_by),
            thin(repartition_by_row_count(df, keys, row_count)),
        )
    num_partitions = max(
        SHUFFLE_TASKS.get(df.sparkSession),
        estimate_num_partitions(df.sparkSession, row_count),
    )
    partitioned_df = thin(df.filter(is_large)).repartitionByRange(
        num_partitions, *keys, *order_by
    )
    # Give each slice its own task; hash partitioning would assign several slices to some tasks.
    sliced_df = materialize(
        partitioned_df.withColumn(_SLICE_COL, F.spark_partition_id())
    ).repartitionById(num_partitions, _SLICE_COL)
    return OrderedGroups(
        list(keys),
        list(order_by),
        thin(repartition_by_row_count(df.filter(~is_large), keys, row_count)),
        sliced_df,
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Ordered groups of rows, split into `small` groups and optional range-partitioned large groups (`sliced`).

    For a sliced group, windows run within each slice and are combined with an aggregate of the preceding slices.
    """

    keys: list[str]
    order: list[str]
    small: DataFrame
    sliced: DataFrame | None = None

    @property
    def rows(self) -> DataFrame:
        return (
            self.small
            if self.sliced is None
            else self.small.unionByName(self.sliced.drop(_SLICE_COL))
        )

    def row_by_row(self, transform: Callable[[DataFrame], DataFrame]) -> OrderedGroups:
        """Apply a row-wise transform that only filters rows or adds columns."""
        return replace(
            self,
            small=transform(self.small),
            sliced=None if self.sliced is None else transform(self.sliced),
        )

    def with_previous(self, **values: Column) -> OrderedGroups:
        """Add the last non-null value of each expression among the group's preceding rows."""
        return self._with_folds(
            values,
            fold=lambda value: F.last(value, ignorenulls=True),
            up_to=-1,
            summarize=lambda value: F.max_by(
                value, F.when(value.isNotNull(), F.struct(*self.order))
            ),
            combine=F.coalesce,
        )

    def with_running_total(self, **amounts: Column) -> OrderedGroups:
        """Add the running total of each non-null amount within the group, including the current row."""
        return self._with_folds(
            amounts,
            fold=F.sum,
            up_to=0,
            summarize=F.sum,
            combine=lambda slice_sum, prefix_sum: slice_sum + F.zeroifnull(prefix_sum),
        )

    def _with_folds(
        self,
        values: dict[str, Column],
        fold: Callable[[Column], Column],
        up_to: int,
        summarize: Callable[[Column], Column],
        combine: Callable[[Column, Column], Column],
    ) -> OrderedGroups:
        """Apply the window function `fold` to each value, from the start of its group to the row offset `up_to`.

        `summarize` is the equivalent aggregate over a whole slice. `combine` merges the result within a slice
        with the result of `fold` over the preceding slices' aggregates.
        """

        def build_window_columns(*partition_cols: str) -> dict[str, Column]:
            window = (
                Window.partitionBy(*partition_cols)
                .orderBy(*self.order)
                .rowsBetween(Window.unboundedPreceding, up_to)
            )
            return {name: fold(value).over(window) for name, value in values.items()}

        small_df = self.small.withColumns(build_window_columns(*self.keys))
        if self.sliced is None:
            return replace(self, small=small_df)

        slice_window = Window.partitionBy(*self.keys).orderBy(_SLICE_COL)
        preceding_slices = slice_window.rowsBetween(Window.unboundedPreceding, -1)
        prefix_df = (
            self.sliced.groupBy(*self.keys, _SLICE_COL)
            .agg(*(summarize(value).alias(name) for name, value in values.items()))
            .withColumn(
                "_carried",
                F.struct(
                    *(
                        fold(F.col(name)).over(preceding_slices).alias(name)
                        for name in values
                    )
                ),
            )
            .withColumn("_continues", F.row_number().over(slice_window) > 1)
            .filter("_continues")
            .select(*self.keys, _SLICE_COL, "_carried")
        )
        # Safe to broadcast: at most one group spans each slice boundary, so there are fewer rows than slices.
        joined_df = self.sliced.join(
            F.broadcast(prefix_df), [*self.keys, _SLICE_COL], "left"
        )
        slice_results = build_window_columns(*self.keys, _SLICE_COL)
        results = {
            name: combine(partial, F.col("_carried")[name])
            for name, partial in slice_results.items()
        }
        return replace(
            self, small=small_df, sliced=joined_df.withColumns(results).drop("_carried")
        )


def with_island_id(df: DataFrame, keys: Sequence[str], period: Column) -> DataFrame:
    """Add `stretch`, a gaps-and-islands ID shared by a group's rows with consecutive `period` numbers.

    Intended for one row per calendar period (e.g. a month or time window), which bounds the size of each group.
    """
    return df.withColumn(
        "stretch",
        period - F.row_number().over(Window.partitionBy(*keys).orderBy(period)),
    )
