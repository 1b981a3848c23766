"""Bucketed shuffles that co-locate each record's snapshots across runs.

Successive runs ingest mostly identical text. Shuffling by run separates those duplicates, so each takes its full
size in the shuffle and in every file written downstream. Co-located, they compress to little more than one copy.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from channelmill.model import RUN
from channelmill.operators.frames import union_all
from channelmill.operators.skew import (
    repartition_by_row_count,
    detect_skew,
    build_skew_predicate,
    lookup,
    estimate_num_partitions,
)
from channelmill.settings import MAX_BROADCAST_RUNS, SHUFFLE_TASKS

BUCKET_COL = "_share"

# Split a skewed channel into more buckets than tasks so that hash partitioning balances the load.
_BUCKETS_PER_TASK = 4


@dataclass(frozen=True)
class BucketingPlan:
    """A plan for splitting `row_count` rows into buckets that each fit in one task.

    `share` is the bucket ID expression. A bucket holds a whole channel or a subset of a skewed channel's records.
    Only records matching `is_hot` are split further, by run, so rows with the same record and run share a bucket.
    """

    share: Column
    is_hot: Column | None
    row_count: int

    def gather(self, rows: DataFrame) -> DataFrame:
        """Add `BUCKET_COL` and repartition by it."""
        return repartition_by_row_count(
            rows.withColumn(BUCKET_COL, self.share), [BUCKET_COL], self.row_count
        )

    def meet(self, rows: DataFrame, runs: DataFrame) -> DataFrame:
        """Repartition like `gather` and inner join to `runs` (one row per run) in the same shuffle.

        A regular join would shuffle by run. Instead, each run's row is replicated to the buckets containing
        that run, where it sorts first as a header and a window propagates its values.
        """
        bucketed_df = rows.withColumn(BUCKET_COL, self.share)
        run_columns = runs.drop(*RUN).columns
        header = F.struct(F.lit(True).alias("_is_listed"), *run_columns).alias("_head")
        headers_df = (
            bucketed_df.select(*RUN, BUCKET_COL)
            .distinct()
            .join(runs, list(RUN))
            .select(*RUN, BUCKET_COL, header)
        )
        run_window = (
            Window.partitionBy(BUCKET_COL, *RUN)
            .orderBy(F.isnull("_head"))
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return (
            repartition_by_row_count(
                union_all([bucketed_df, headers_df]), [BUCKET_COL], self.row_count
            )
            .withColumn("_run", F.first("_head").over(run_window))
            .filter(F.isnull("_head") & F.isnotnull("_run"))
            .select(
                *bucketed_df.columns,
                *(F.col("_run")[name].alias(name) for name in run_columns),
            )
        )


def can_broadcast(runs: DataFrame) -> bool:
    return runs.count() <= MAX_BROADCAST_RUNS.get(runs.sparkSession)


def plan_gathering(rows: DataFrame, id_column: str) -> BucketingPlan:
    """Plan buckets from row counts per channel, and per record in skewed channels. `rows` should be materialized."""
    spark = rows.sparkSession
    is_skewed, row_count = detect_skew(rows, ["channel"])
    if is_skewed is None:
        return BucketingPlan(F.xxhash64("channel"), None, row_count)
    is_hot = build_skew_predicate(rows.filter(is_skewed), ["channel", id_column])
    bucket_keys = (
        [id_column]
        if is_hot is None
        else [id_column, F.when(is_hot, F.col("workflow"))]
    )
    num_buckets = _BUCKETS_PER_TASK * max(
        SHUFFLE_TASKS.get(spark), estimate_num_partitions(spark, row_count)
    )
    return BucketingPlan(
        F.xxhash64(
            "channel", F.when(is_skewed, F.pmod(F.xxhash64(*bucket_keys), num_buckets))
        ),
        is_hot,
        row_count,
    )


def apply_by_record(
    rows: DataFrame,
    id_column: str,
    transform: Callable[[DataFrame, list[str]], DataFrame],
    runs: DataFrame | None = None,
    presorted: bool = False,
) -> DataFrame:
    """Apply a per-record `transform` to materialized `rows`, joined to `runs` if given.

    Each group in the transform must lie within one record of one channel. The transform receives the rows and
    partition columns to prepend to its own keys, which avoids another shuffle. For hot records that list is empty,
    so it distributes them by its own keys. Set `presorted` if `rows` is the materialized output of such a transform.
    """
    if runs is not None and can_broadcast(runs):
        rows = rows.join(F.broadcast(runs), list(RUN))
        runs = None
    plan = plan_gathering(rows, id_column)
    regular_df = rows if plan.is_hot is None else rows.filter(~plan.is_hot)
    regular_df = (
        regular_df
        if presorted
        else regular_df.sortWithinPartitions("channel", id_column)
    )
    result = transform(
        plan.gather(regular_df) if runs is None else plan.meet(regular_df, runs),
        [BUCKET_COL],
    ).drop(BUCKET_COL)
    if plan.is_hot is None:
        return result
    hot_df = rows.filter(plan.is_hot)
    return result.unionByName(
        transform(hot_df if runs is None else lookup(hot_df, runs, RUN), [])
    )
