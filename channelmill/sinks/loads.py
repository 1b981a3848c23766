"""Write-audit-publish for Parquet tables, using atomic, numbered loads.

    <root>/<table>/load_id=7/...parquet
    <root>/_started/7      reserves the load ID
    <root>/_commits/5      lists the loads that make up each table as of this commit

A load writes only new directories and becomes visible through one small commit file, written last. Readers
therefore see a load atomically across all of its tables, and an interrupted load needs no recovery.
Data from earlier jobs is never deleted; `unused_folders` lists what an operator or lifecycle rule can remove.
"""

from __future__ import annotations

import json
from bisect import bisect
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, replace
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from channelmill.files import ManagedDirectory, HadoopPath

LOAD_ID = "load_id"


class ConcurrentLoadError(RuntimeError):
    """Another job committed to the same directory first. Nothing was published; retry the job."""


@dataclass(frozen=True)
class TableState:
    schema: dict
    partition_by: list[str]
    loads: list[int]

    @property
    def struct(self) -> StructType:
        return StructType.fromJson(self.schema)


@dataclass(frozen=True)
class _MarkerLog:
    """A directory of marker files, numbered consecutively from 1."""

    spark: SparkSession
    folder: str

    def file(self, number: int) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.folder}/{number}")

    def last(self) -> int:
        """Return the latest marker number, or 0 if there are no markers.

        Uses binary search, because a stream creates too many markers to list on every batch.
        """
        upper_bound = 1
        while self.file(upper_bound).exists():
            upper_bound *= 2
        return bisect(
            range(1, upper_bound),
            False,
            key=lambda number: not self.file(number).exists(),
        )

    def claim(self, number: int, text: str = "") -> bool:
        """Try to create a marker, returning False if it already exists."""
        try:
            self.file(number).create(text)
        except FileExistsError:
            return False
        return True


class LoadFolder:
    """A directory of tables that are committed together.

    Uses optimistic concurrency control: when two loads overlap, the second to commit fails.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._started = _MarkerLog(spark, f"{root}/_started")
        self._commits = _MarkerLog(spark, f"{root}/_commits")
        self._made: dict[str, ManagedDirectory] = {}

    def version(self) -> int:
        """Return the latest commit number."""
        return self._commits.last()

    def tables(self) -> dict[str, TableState]:
        """Return the state of each table as of the latest commit."""
        return self._tables_at(self.version())

    def has(self, name: str) -> bool:
        return name in self.tables()

    def scan(
        self, name: str, state: TableState | None = None, with_files: bool = False
    ) -> DataFrame:
        """Read a table's committed loads, including `load_id` and, optionally, file metadata."""
        state = state or self.tables()[name]
        schema = state.struct.add(LOAD_ID, "long")
        reader = self.spark.read.schema(schema).option(
            "basePath", f"{self.root}/{name}"
        )
        df = reader.parquet(*(self.path(name, load_id) for load_id in state.loads))
        return df.select(
            *schema.names,
            *(["_metadata.file_path", "_metadata.file_size"] if with_files else []),
        )

    def read(self, name: str) -> DataFrame:
        return self.scan(name).drop(LOAD_ID)

    @contextmanager
    def load(self, based_on: int | None = None) -> Iterator[Load]:
        """Open a load, and commit it if the block succeeds and no other writer has committed in the meantime.

        For a read-modify-write, pass the `version` that was read as `based_on`.
        """
        version = self.version() if based_on is None else based_on
        snapshot = self._tables_at(version)
        load = Load(
            self,
            next(filter(self._started.claim, count(self._started.last() + 1))),
            dict(snapshot),
        )
        yield load
        # The trailing newline distinguishes a complete commit from a truncated or in-progress one.
        manifest = (
            json.dumps({name: asdict(state) for name, state in load.tables.items()})
            + "\n"
        )
        if self._tables_at(version) != snapshot or not self._commits.claim(
            version + 1, manifest
        ):
            raise ConcurrentLoadError(self.root)

    def unused_folders(self) -> list[str]:
        """List the directories of replaced and abandoned loads, which no new reader will open."""
        tables = self.tables()
        candidate_ids = range(
            1, max((n for state in tables.values() for n in state.loads), default=0) + 1
        )
        unused = []
        for name in sorted(HadoopPath(self.spark, self.root).children()):
            load_dirs = set(HadoopPath(self.spark, f"{self.root}/{name}").children())
            live_ids = tables[name].loads if name in tables else []
            unused += [
                self.path(name, n)
                for n in candidate_ids
                if f"{LOAD_ID}={n}" in load_dirs and n not in live_ids
            ]
        return unused

    def remove_own_unused(self) -> list[str]:
        """Delete the unused directories created by this instance, and return the remaining unused ones."""
        for path in set(self.unused_folders()) & set(self._made):
            self._made.pop(path).remove()
        return self.unused_folders()

    def small_tail(self, name: str) -> list[int]:
        """Return the trailing loads to compact, from the first that is no larger than all later ones combined.

        Compacting them at least doubles the size of a row's load, which limits write amplification.
        """
        load_ids = self.tables()[name].loads
        sizes = [
            HadoopPath(self.spark, self.path(name, load_id)).size()
            for load_id in load_ids
        ]
        return load_ids[
            next(
                (i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])), -2
            ) :
        ]

    def make(self, name: str, load_id: int) -> str:
        load_dir = ManagedDirectory(self.spark, self.path(name, load_id))
        self._made[load_dir.path] = load_dir
        return load_dir.path

    def path(self, name: str, load_id: int) -> str:
        return f"{self.root}/{name}/{LOAD_ID}={load_id}"

    def _tables_at(self, version: int) -> dict[str, TableState]:
        for number in range(version, 0, -1):
            manifest = self._commits.file(number).read_text()
            if manifest.endswith("\n"):
                return {
                    name: TableState(**state)
                    for name, state in json.loads(manifest).items()
                }
        return {}


@dataclass
class Load:
    """An open load. It writes each table at most once, and its output can be validated before the commit."""

    folder: LoadFolder
    id: int
    tables: dict[str, TableState]

    def append(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        previous_loads = self.tables[name].loads if name in self.tables else []
        self.replace(name, df, partition_by)
        self.tables[name] = replace(self.tables[name], loads=[*previous_loads, self.id])

    def replace(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        codec = self.folder.spark.conf.get(
            "spark.sql.parquet.compression.codec", "zstd"
        )
        df.write.parquet(
            self.folder.make(name, self.id), "append", list(partition_by) or None, codec
        )
        self.tables[name] = TableState(
            df.schema.toNullable().jsonValue(), list(partition_by), [self.id]
        )

    def narrow(self, name: str, columns: Sequence[str]) -> None:
        """Restrict a table's schema to `columns` without rewriting its files."""
        state = self.tables[name]
        self.tables[name] = replace(
            state,
            schema=StructType([state.struct[column] for column in columns]).jsonValue(),
        )

    def written(self, name: str, with_files: bool = False) -> DataFrame:
        """Return the rows that this load wrote to a table."""
        return self.folder.scan(
            name, replace(self.tables[name], loads=[self.id]), with_files
        ).drop(LOAD_ID)

    def scan(self, name: str) -> DataFrame:
        """Read a table, including this load's uncommitted changes."""
        return self.folder.scan(name, self.tables[name])

    def retire(self, name: str, load_ids: Collection[int]) -> None:
        """Remove earlier loads from a table's metadata without deleting their files."""
        state = self.tables[name]
        self.tables[name] = replace(
            state, loads=[load_id for load_id in state.loads if load_id not in load_ids]
        )
