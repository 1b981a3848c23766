"""Hot key detection and skew-tolerant joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from channelmill.settings import MAX_GROUP_ROWS, ROWS_PER_TASK, SHUFFLE_TASKS, Setting

_MAX_LISTED_GROUPS = 10_000


def build_skew_predicate(
    rows: DataFrame, keys: Sequence[str], limit: Setting = MAX_GROUP_ROWS
) -> Column | None:
    """Build a predicate on `keys` matching every group with more than `limit` rows, or None if there are none.

    It may also match small groups, and matches all rows if there are too many large groups to list. Only the
    key columns are read, and counts are partially aggregated before the shuffle.
    """
    key_hash = F.xxhash64(*keys)
    large_groups = (
        rows.groupBy(key_hash)
        .count()
        .filter(F.col("count") > limit.get(rows.sparkSession))
    )
    # Without `orderBy`, `take` would scan a few partitions at a time in successive jobs.
    hot_hashes = [
        row[0] for row in large_groups.orderBy("count").take(_MAX_LISTED_GROUPS + 1)
    ]
    if not hot_hashes:
        return None
    return (
        key_hash.isin(hot_hashes)
        if len(hot_hashes) <= _MAX_LISTED_GROUPS
        else F.lit(True)
    )


def detect_skew(rows: DataFrame, keys: Sequence[str]) -> tuple[Column | None, int]:
    """Return the same predicate as `build_skew_predicate`, plus the total row count from the same pass."""
    key_hash = F.xxhash64(*keys)
    hash_if_large = F.when(
        F.col("count") > MAX_GROUP_ROWS.get(rows.sparkSession), F.col("code")
    ).alias("large")
    group_sizes = (
        rows.groupBy(key_hash.alias("code")).count().groupBy(hash_if_large).sum("count")
    )
    collected = group_sizes.orderBy("large").take(_MAX_LISTED_GROUPS + 2)
    hot_hashes = [group_hash for group_hash, _ in collected if group_hash is not None]
    if len(hot_hashes) > _MAX_LISTED_GROUPS:
        return F.lit(True), rows.count()
    return key_hash.isin(hot_hashes) if hot_hashes else None, sum(
        size for _, size in collected
    )


def estimate_num_partitions(spark: SparkSession, row_count: int) -> int:
    return -(-row_count // ROWS_PER_TASK.get(spark))


def repartition_by_row_count(
    rows: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Repartition by `keys`, scaling the partition count with the approximate `row_count` to bound task size.

    Spark sizes partitions by compressed bytes, a poor estimate of the memory that repetitive rows need. It only
    chooses the partition count when the rows fit in one task per core.
    """
    spark = rows.sparkSession
    num_partitions = estimate_num_partitions(spark, row_count)
    if num_partitions <= min(
        spark.sparkContext.defaultParallelism, SHUFFLE_TASKS.get(spark)
    ):
        return rows.repartition(*keys)
    return rows.repartition(num_partitions, *keys)


def lookup(
    rows: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed `rows` to a lookup `table` with one row per key.

    Spark broadcasts the table if it is small. Otherwise, adaptive query execution (AQE) splits hot keys across
    tasks, but only if the join does not share its shuffle with an upstream or downstream aggregation or window.
    Adding the key hash as an extra join key guarantees this. The key types must match on both sides.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    rows, table = (
        df.withColumn("_hash", F.xxhash64(*join_keys)) for df in (rows, table)
    )
    return rows.join(table, [*join_keys, "_hash"], how).drop("_hash")


def salt(rows: DataFrame, *spread_by: Column | str) -> Column:
    """Return a salt in the range [0, `SHUFFLE_TASKS`) that is deterministic across task retries."""
    return F.pmod(F.xxhash64(*spread_by), F.lit(SHUFFLE_TASKS.get(rows.sparkSession)))


def salted_lookup(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Join like `lookup`, but use salting to split hot keys with or without AQE.

    Rows are salted by the `spread_by` columns (all columns by default). Each lookup row is replicated once per salt
    value present for its key, so a rare key needs only one copy. `rows` is scanned twice and should be materialized.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    salted_df = rows.withColumn("_salt", salt(rows, *spread_by or rows.columns))
    replicated_df = (
        salted_df.select(*join_keys, "_salt").distinct().join(table, join_keys)
    )
    return salted_df.join(replicated_df, [*join_keys, "_salt"], how).drop("_salt")
