"""A table with one row per key, maintained by upserts."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession

from channelmill.operators.ranking import latest_per_key
from channelmill.settings import MAX_UPSERTS
from channelmill.sinks.loads import LOAD_ID, Load, LoadFolder


class KeyedTable:
    """A merge-on-read table: upserts only append rows, and readers deduplicate by key.

    Readers keep the row with the greatest `newest_by` values, breaking ties by the latest load. This makes
    upserts idempotent, so a stream can safely replay a batch after a restart.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        name: str,
        key: Sequence[str],
        newest_by: Sequence[str] = (),
    ):
        self.folder = LoadFolder(spark, root)
        self.name = name
        self.key = list(key)
        self.newest_by = list(newest_by)

    def exists(self) -> bool:
        return self.folder.has(self.name)

    def read(
        self, only: DataFrame | None = None, ever: Column | None = None
    ) -> DataFrame:
        """Return the latest row per key, optionally restricted to the keys in `only`.

        `ever` is an additional predicate, pushed down to the file scan before deduplication. Once true for
        a key, it must stay true for all later versions of that key.
        """
        state = self.folder.tables()[self.name]
        df = self.folder.scan(self.name, state)
        if ever is not None:
            df = df.filter(ever)
        if only is not None:
            df = df.join(only.select(*self.key).distinct(), self.key, "left_semi")
        if len(state.loads) > 1:
            df = latest_per_key(df, self.key, [*self.newest_by, LOAD_ID])
        return df.select(*state.struct.names)

    def upsert(self, df: DataFrame) -> None:
        """Insert or update the rows of `df`, which must have unique keys."""
        with self.changing() as load:
            load.append(self.name, df)

    @contextmanager
    def changing(self) -> Iterator[Load]:
        """Like `upsert`, but yield the load so the caller can append to this table and side tables in one commit."""
        with self.folder.load() as load:
            yield load
        if any(
            len(state.loads) > MAX_UPSERTS.get(self.folder.spark)
            for state in load.tables.values()
        ):
            self.compact()

    def upsert_changes(self, df: DataFrame) -> None:
        """Upsert only new or changed rows, so that each load contains just the changes."""
        self.upsert(df.subtract(self.read(only=df)) if self.exists() else df)

    def replace(self, df: DataFrame) -> None:
        with self.folder.load() as load:
            load.replace(self.name, df)

    def compact(self) -> None:
        """Compact each table's small recent loads into one, leaving large older loads untouched."""
        with self.folder.load() as load:
            for name, state in list(load.tables.items()):
                loads_to_compact = self.folder.small_tail(name)
                df = self.folder.scan(name, replace(state, loads=loads_to_compact))
                if name == self.name:
                    df = latest_per_key(df, self.key, [*self.newest_by, LOAD_ID])
                load.append(name, df.drop(LOAD_ID))
                load.retire(name, loads_to_compact)
