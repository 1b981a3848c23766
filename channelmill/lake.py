"""Access to the data lake, the root directory for all job output."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from channelmill.files import HadoopPath
from channelmill.model import RUN
from channelmill.sinks.catalog import Catalog
from channelmill.sinks.keyed import KeyedTable
from channelmill.sinks.loads import LoadFolder
from channelmill.sinks.run_log import RunLog
from channelmill.sinks.runs import RunTables
from channelmill.sinks.warehouse import by_day_and_artist
from channelmill.workspace import scratch_path

# Config key for the lake's catalog database. If unset, the database name is derived from the lake's path.
DATABASE_SETTING = "spark.channelmill.database"


class Lake:
    """Resolves paths and tables under `root`. Without a root, uses a temporary lake scoped to the application.

    The landing and quality report directories can each be overridden, even per run. Published tables are
    always stored in the lake; `processed_dir` receives a plain Parquet copy of the processed tables.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        *,
        landing_dir: str | None = None,
        processed_dir: str | None = None,
        report_dir: str | None = None,
    ):
        self.spark = spark
        self.is_lasting = root is not None
        self.root = HadoopPath(spark, root or scratch_path(spark, "lake")).absolute()
        self.landing_dir = landing_dir or self.path("landing")
        self.report_dir = report_dir or self.path("dq_reports")
        self.published = RunTables(
            spark, self.path("published"), arrange=by_day_and_artist
        )
        self.processed_dir = processed_dir
        self.log = RunLog(spark, self.path("job_log"))
        default_database = "lake_" + hashlib.sha256(self.root.encode()).hexdigest()[:12]
        self.catalog = Catalog(
            spark,
            spark.conf.get(DATABASE_SETTING, default_database),
            self.path("catalog"),
        )

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def has(self, pattern: str) -> bool:
        return HadoopPath(self.spark, self.path(pattern)).matches_anything()

    def folder(self, name: str) -> LoadFolder:
        return LoadFolder(self.spark, self.path(name))

    def folders(self) -> list[LoadFolder]:
        """Return every load folder in the lake that contains tables."""
        parents = (self.root, self.report_dir)
        paths = [
            f"{parent}/{name}"
            for parent in parents
            for name in sorted(HadoopPath(self.spark, parent).children())
        ]
        return [
            folder
            for path in paths
            if (folder := LoadFolder(self.spark, path)).tables()
        ]

    def run_tables(self, name: str, run_key: Sequence[str] = RUN) -> RunTables:
        return RunTables(self.spark, self.path(name), run_key)

    def keyed_table(
        self, name: str, key_columns: Sequence[str], newest_by: Sequence[str] = ()
    ) -> KeyedTable:
        return KeyedTable(self.spark, self.path(name), name, key_columns, newest_by)

    def reports(self, stage: str) -> RunTables:
        """Return the data quality report tables for the `landed` or `cleaned` stage."""
        return RunTables(self.spark, f"{self.report_dir}/{stage}")

    def replace_runs(
        self, name: str, runs_df: DataFrame, df: DataFrame, run_key: Sequence[str] = RUN
    ) -> DataFrame:
        """Replace all rows of table `name` for the runs in `runs_df` with `df`, and return the stored table."""
        tables = self.run_tables(name, run_key)
        tables.publish(runs_df, {name: df})
        return tables.read(name)

    def replace_table(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite table `name` with `df`, register it, and read it back from the catalog."""
        folder = self.folder(name)
        with folder.load() as load:
            load.replace(name, df)
        self.catalog.register(folder)
        return self.catalog.table(name)
