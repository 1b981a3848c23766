"""Register stored tables in the Spark catalog, so that they can be queried by name."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import takewhile
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from channelmill.files import HadoopPath
from channelmill.layout import NULL_PARTITION
from channelmill.sinks.loads import LOAD_ID, LoadFolder, TableState
from channelmill.sinks.runs import COMMITS, OLD_LOAD_ID, REPLACED
from channelmill.workspace import run_in_parallel


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


class Catalog:
    """A catalog database that exposes each stored table as a view and an external table.

    Query the view `<name>` for the currently published rows. It is backed by an external table over
    all data files, partitioned by load ID and by the table's own partition columns.
    """

    def __init__(self, spark: SparkSession, database: str, location: str):
        self.spark = spark
        self.database = database
        self.location = location

    def table(self, name: str) -> DataFrame:
        return self.spark.table(self._identifier(name))

    def register(self, folder: LoadFolder) -> None:
        """Sync the catalog with the folder's latest commit. This operation is idempotent."""
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION {_quote_literal(self.location)}"
        )
        states = {
            name: state for name, state in folder.tables().items() if name != COMMITS
        }
        anti_join = (
            self._exclude_replaced(folder, states.pop(REPLACED))
            if REPLACED in states
            else ""
        )
        run_in_parallel(
            self.spark,
            *(
                partial(self._create_view, folder, *table, anti_join)
                for table in states.items()
            ),
        )

    def _create_view(
        self, folder: LoadFolder, name: str, state: TableState, anti_join: str
    ) -> None:
        external_table = self._create_table(folder, name, state)
        self.spark.sql(
            f"""CREATE OR REPLACE VIEW {self._identifier(name)} AS
                SELECT {", ".join(state.struct.names)} FROM {external_table} stored {anti_join}
                WHERE stored.{LOAD_ID} IN ({", ".join(map(str, state.loads)) or "NULL"})"""
        )

    def _exclude_replaced(self, folder: LoadFolder, state: TableState) -> str:
        """Register the `replaced` table and return an anti-join clause that excludes its runs."""
        replaced_table = self._create_table(folder, REPLACED, state)
        run_conditions = [
            f"gone.{column} = stored.{column}"
            for column in state.struct.names
            if column != OLD_LOAD_ID
        ]
        load_conditions = [
            f"gone.{LOAD_ID} = {state.loads[0]}",
            f"gone.{OLD_LOAD_ID} = stored.{LOAD_ID}",
        ]
        return f"LEFT ANTI JOIN {replaced_table} gone ON {' AND '.join(run_conditions + load_conditions)}"

    def _create_table(self, folder: LoadFolder, name: str, state: TableState) -> str:
        """Create the external table if needed, add missing partitions, and return its identifier.

        The name includes a hash of the location and schema, so an existing table is always safe to reuse.
        """
        location = f"{folder.root}/{name}"
        ddl = state.struct.toDDL()
        table = self._identifier(
            f"{name}_files_{hashlib.sha256((location + ddl).encode()).hexdigest()[:8]}"
        )
        unregistered_loads = state.loads
        if self.spark.catalog.tableExists(table):
            unregistered_loads = list(
                takewhile(partial(self._lacks_load, table), reversed(state.loads))
            )
        else:
            self.spark.sql(
                f"""CREATE TABLE IF NOT EXISTS {table} ({ddl}, {LOAD_ID} bigint) USING parquet
                    PARTITIONED BY ({", ".join([LOAD_ID, *state.partition_by])}) LOCATION {_quote_literal(location)}"""
            )
        partition_specs = [
            f"PARTITION ({', '.join([f'{LOAD_ID} = {load_id}', *clauses])})"
            for load_id in unregistered_loads
            for clauses in self._partitions_in(
                folder.path(name, load_id), state.partition_by
            )
        ]
        if partition_specs:
            self.spark.sql(
                f"ALTER TABLE {table} ADD IF NOT EXISTS {' '.join(partition_specs)}"
            )
        return table

    def _lacks_load(self, table: str, load_id: int) -> bool:
        return not self.spark.sql(
            f"SHOW PARTITIONS {table} PARTITION ({LOAD_ID} = {load_id})"
        ).take(1)

    def _partitions_in(self, path: str, columns: Sequence[str]) -> Iterator[list[str]]:
        """Yield the `column = value` clauses for each partition of one load, without listing other loads."""
        if not columns:
            yield []
            return
        for child in HadoopPath(self.spark, path).children():
            column, _, value = child.partition("=")
            if column == columns[0]:
                clause = f"{column} = {'NULL' if value == NULL_PARTITION else _quote_literal(unquote(value))}"
                yield from (
                    [clause, *rest]
                    for rest in self._partitions_in(f"{path}/{child}", columns[1:])
                )

    def _identifier(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"
