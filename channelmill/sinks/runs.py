"""Tables with per-run overwrite semantics: reloading a run replaces only that run."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager, suppress
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from channelmill.model import RUN
from channelmill.operators.skew import lookup
from channelmill.settings import MAX_LOADS
from channelmill.sinks.loads import LOAD_ID, ConcurrentLoadError, Load, LoadFolder
from channelmill.workspace import run_named_in_parallel, run_in_parallel

COMMITS = "commits"
REPLACED = "replaced"
OLD_LOAD_ID = "old_load_id"

_MAX_RETRIES = 3


class RunTables:
    """A group of tables that are published atomically and overwritten per run.

    Partitioning by run would create one small file per run and table, each needing a rename at commit time.
    Instead, a load stores any number of runs in large files and records them in the `commits` table. A run's
    current rows come from the latest load that records it, so a run can also be overwritten with no rows.
    Fully replaced loads are no longer read. For partially replaced loads, the `replaced` table, which is
    usually empty or small, holds tombstones for the runs that readers must filter out. As loads accumulate,
    the small recent ones are compacted into one, with `arrange` controlling each table's data layout.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        run_key: Sequence[str] = RUN,
        arrange: Callable[[DataFrame], DataFrame] = lambda df: df,
    ):
        self.arrange = arrange
        self.folder = LoadFolder(spark, root)
        self.run_key = list(run_key)

    def names(self) -> list[str]:
        return [
            name for name in self.folder.tables() if name not in (COMMITS, REPLACED)
        ]

    def read(self, name: str, with_files: bool = False) -> DataFrame:
        return self.read_together([name], with_files)[name]

    def read_together(
        self, names: Sequence[str], with_files: bool = False
    ) -> dict[str, DataFrame]:
        """Read a consistent snapshot of several tables from the same commit."""
        return {
            name: df.drop(LOAD_ID)
            for name, df in self.current_rows(names, with_files).items()
        }

    def commits(self) -> DataFrame:
        """Return one row for each commit of each run."""
        return self.folder.scan(COMMITS)

    def uncommitted(self, df: DataFrame) -> DataFrame:
        """Return the rows of `df` whose run has not been committed yet."""
        if not self.folder.has(COMMITS):
            return df
        committed_runs = self.commits().select(*self.run_key).distinct()
        return lookup(df, committed_runs, self.run_key, "left_anti").select(*df.columns)

    def publish(
        self,
        runs: DataFrame,
        tables: Mapping[str, DataFrame],
        partition_by: str | None = None,
    ) -> Load:
        """Overwrite all data for `runs` with `tables`. Every run with rows in `tables` must appear in `runs`.

        Tables that have the column `partition_by` are partitioned by it.
        """

        def write_table(name: str, df: DataFrame, load: Load) -> None:
            load.append(
                name, df, [column for column in df.columns if column == partition_by]
            )

        return self.publish_by(
            runs, [partial(write_table, *table) for table in tables.items()]
        )

    def publish_by(
        self, runs: DataFrame, writers: Sequence[Callable[[Load], None]]
    ) -> Load:
        """Like `publish`, but run `writers` in parallel to append the tables to a load.

        The load is retried on a commit conflict, so single-run jobs can execute concurrently.
        """

        def try_publish() -> Load:
            commits_state = self.folder.tables().get(COMMITS)
            if commits_state and len(commits_state.loads) >= MAX_LOADS.get(
                self.folder.spark
            ):
                self.rewrite(self.folder.small_tail(COMMITS))
            with self.folder.load() as load:
                record_runs = partial(self._list_runs, load, runs)
                run_in_parallel(
                    self.folder.spark,
                    *(partial(writer, load) for writer in writers),
                    record_runs,
                )
                self._hide_replaced(load)
            return load

        for _ in range(_MAX_RETRIES):
            with suppress(ConcurrentLoadError):
                return try_publish()
        return try_publish()

    @contextmanager
    def replacing(self, runs: DataFrame, based_on: int | None = None) -> Iterator[Load]:
        """Like `publish`, but yield the load so the caller can append and validate the tables. Does not retry."""
        with self.folder.load(based_on) as load:
            yield load
            self._list_runs(load, runs)
            self._hide_replaced(load)

    def withdraw(self, runs: DataFrame) -> None:
        """Logically delete `runs` from every table."""
        self.publish(runs, {})

    def rewrite(
        self,
        load_ids: Collection[int],
        filter_rows: Callable[[str, DataFrame], DataFrame] = lambda name, df: df,
        based_on: int | None = None,
        arrange: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Compact `load_ids` into one load, applying `filter_rows` to each table's current rows.

        If given, `arrange` overrides the default layout function.
        """
        if not load_ids:
            return
        with self.folder.load(based_on) as load:
            is_rewritten = F.col(LOAD_ID).isin(list(load_ids))
            last_loads = (
                self.commits().groupBy(*self.run_key).agg(F.max(LOAD_ID).alias(LOAD_ID))
            )

            def write_table(name: str, df: DataFrame) -> None:
                filtered_df = filter_rows(name, df.filter(is_rewritten).drop(LOAD_ID))
                load.append(
                    name,
                    (arrange or self.arrange)(filtered_df),
                    load.tables[name].partition_by,
                )

            writers = [
                partial(write_table, *table)
                for table in self.current_rows(self.names()).items()
            ]
            run_in_parallel(
                self.folder.spark,
                *writers,
                partial(self._list_runs, load, last_loads.filter(is_rewritten)),
            )
            load.tables.pop(REPLACED, None)
            for name in list(load.tables):
                load.retire(name, load_ids)
            self._find_replaced(load)

    def loads_with_replaced_rows(self) -> list[int]:
        """Return the IDs of loads whose files still contain tombstoned rows."""
        if not self.folder.has(REPLACED):
            return []
        return [
            load_id
            for (load_id,) in self.folder.read(REPLACED)
            .select(OLD_LOAD_ID)
            .distinct()
            .collect()
        ]

    def current_rows(
        self, names: Sequence[str], with_files: bool = False
    ) -> dict[str, DataFrame]:
        """Like `read_together`, but include each row's `load_id`."""
        states = self.folder.tables()
        scans = {
            name: partial(self.folder.scan, name, states[name], with_files)
            for name in names
        }
        tables = run_named_in_parallel(self.folder.spark, scans)
        if REPLACED not in states:
            return tables
        tombstones = (
            self.folder.scan(REPLACED, states[REPLACED])
            .drop(LOAD_ID)
            .withColumnRenamed(OLD_LOAD_ID, LOAD_ID)
        )
        return {
            name: df.join(tombstones, tombstones.columns, "left_anti").select(
                df.columns
            )
            for name, df in tables.items()
        }

    def _list_runs(self, load: Load, runs: DataFrame) -> None:
        load.append(COMMITS, runs.select(*self.run_key).distinct())

    def _hide_replaced(self, load: Load) -> None:
        """Hide earlier versions of this load's runs.

        Most loads contain only new runs, so check for overlap first and skip the update if there is none.
        """
        if load.tables[COMMITS].loads == [load.id]:
            return
        previous_commits = load.scan(COMMITS).filter(F.col(LOAD_ID) != load.id)
        if not previous_commits.join(
            load.written(COMMITS), self.run_key, "left_semi"
        ).isEmpty():
            self._find_replaced(load)

    def _find_replaced(self, load: Load) -> None:
        names = [name for name in load.tables if name not in (COMMITS, REPLACED)]
        previous_loads = {
            load_id for name in names for load_id in load.tables[name].loads
        } - {load.id}
        if not previous_loads:
            return
        commits = load.scan(COMMITS).filter(F.col(LOAD_ID) >= min(previous_loads))
        last_load = F.max(LOAD_ID).over(Window.partitionBy(*self.run_key))
        commits = commits.withColumn("is_current", F.col(LOAD_ID) == last_load)
        live_loads = (
            commits.groupBy(LOAD_ID)
            .agg(
                F.bool_or("is_current").alias("some"),
                F.bool_and("is_current").alias("whole"),
            )
            .filter("some")
        )
        all_current_by_load = {row[LOAD_ID]: row.whole for row in live_loads.collect()}
        for name in names:
            load.retire(name, previous_loads - set(all_current_by_load))
        load.tables.pop(REPLACED, None)
        if partly_replaced := [
            load_id
            for load_id, all_current in all_current_by_load.items()
            if not all_current
        ]:
            tombstones = commits.filter(
                ~F.col("is_current") & F.col(LOAD_ID).isin(partly_replaced)
            )
            load.replace(
                REPLACED,
                tombstones.select(*self.run_key, F.col(LOAD_ID).alias(OLD_LOAD_ID)),
            )
