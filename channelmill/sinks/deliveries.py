"""Change detection for input runs that are new or modified since a job last loaded them."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelmill.functions.columns import decimal_sum
from channelmill.sinks.keyed import KeyedTable
from channelmill.workspace import materialize


def compute_fingerprints(rows: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return the row count and an order-independent checksum for each key."""
    # xxhash64 skips nulls, so hash the null flags too to detect a value moving to an adjacent column.
    row_hash = F.xxhash64(*rows.columns, *map(F.isnull, rows.columns))
    return rows.groupBy(*key_columns).agg(
        F.count("*").alias("rows"), decimal_sum(row_hash).alias("checksum")
    )


@contextmanager
def changed_runs(loaded: KeyedTable, rows: DataFrame) -> Iterator[DataFrame]:
    """Yield the keys whose fingerprints differ from those in `loaded`, and upsert the fingerprints on success.

    An interrupted job receives the same keys on restart, so loading them must be idempotent.
    """
    fingerprints_df = compute_fingerprints(rows, loaded.key)
    changed_df = materialize(
        fingerprints_df.subtract(loaded.read()) if loaded.exists() else fingerprints_df
    )
    yield changed_df.select(*loaded.key)
    loaded.upsert(changed_df)
