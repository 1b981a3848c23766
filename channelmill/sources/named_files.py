"""Read landed files from arbitrary paths in a DataFrame, isolating read failures to the affected run.

Spark's readers cannot take paths from a column, and either fail on a bad file or skip it silently. Here,
executor tasks list the files, read them in splits, and report read errors as rows.
"""

from __future__ import annotations

from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from channelmill import layout
from channelmill.functions.columns import named_struct
from channelmill.model import RUN
from channelmill.settings import SHUFFLE_TASKS, SPLIT_BYTES
from channelmill.sources import part_reader

# Pickle the task code by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(part_reader)
cloudpickle.register_pickle_by_value(layout)


def list_named_files(store: layout.Store, files: DataFrame) -> DataFrame:
    """List the splits of `files`, given by run, `kind` and `path`. A missing file yields one row with `fault` set."""
    repartitioned = files.select(*RUN, "kind", "path").repartition(
        SHUFFLE_TASKS.get(files.sparkSession), *RUN, "kind"
    )
    list_splits = partial(
        part_reader.list_splits, store, SPLIT_BYTES.get(files.sparkSession)
    )
    return repartitioned.mapInArrow(
        list_splits, from_arrow_schema(part_reader.SPLIT_SCHEMA)
    )


def read_named_files(store: layout.Store, files: DataFrame) -> DataFrame:
    """Read `files` in the format of `read_lines`, adding a row with `fault` set for each failed split."""
    return read_listed_splits(store, list_named_files(store, files))


def read_listed_splits(store: layout.Store, splits: DataFrame) -> DataFrame:
    """Like `read_named_files`, but read only the given `splits` from `list_named_files`."""
    df = splits.repartition(
        SHUFFLE_TASKS.get(splits.sparkSession), *RUN, "kind", "part", "start"
    )
    lines_df = df.mapInArrow(
        partial(part_reader.read_splits, store),
        from_arrow_schema(part_reader.SPLIT_LINES_SCHEMA),
    )
    return lines_df.select(
        *RUN,
        "kind",
        "fault",
        named_struct(part="part", split="start").alias("file_split"),
        "ingested_at",
        F.explode_outer(F.col("lines").cast("array<string>")).alias("line_text"),
    )
