"""Top-N ranking and deduplication by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `limit` rows of each group sorted by `order_by`, ranked from 1 in `rank_col`.

    Spark turns a filter on `row_number` into a window group limit that also runs before the shuffle, so each
    task emits at most `limit` rows per key, regardless of its input size.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= limit)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the row with the greatest `order_by` values per key. Nulls rank lowest; null keys compare equal."""
    return top_per_group(
        df, keys, [F.desc_nulls_last(name) for name in order_by], 1, "_place"
    ).drop("_place")


def top_overall(
    df: DataFrame, order_by: Sequence[Column | str], limit: int, rank_col: str
) -> DataFrame:
    """Return the global top `limit` rows. Each task keeps a local top N, and only the final rows are ranked."""
    return (
        df.orderBy(*order_by)
        .limit(limit)
        .withColumn(rank_col, F.row_number().over(Window.orderBy(*order_by)))
    )
