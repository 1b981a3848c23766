"""Read a stored table as a stream."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from channelmill.files import HadoopPath
from channelmill.sources.tables import (
    SCHEMAS,
    read_table,
    detect_table_format,
    table_path,
)
from channelmill.workspace import scratch_path


def stream_folder(
    spark: SparkSession, path: str, schema: StructType | str, **options: str | int
) -> DataFrame:
    """Stream Parquet files as they arrive in `path` or its subdirectories."""
    return spark.readStream.load(
        path, "parquet", schema, recursiveFileLookup=True, **options
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, **options: str | int
) -> DataFrame:
    """Stream a table from its original location, so that a restart reads only newly added files."""
    file_format = detect_table_format(spark, data_dir, name)
    path = table_path(data_dir, name, file_format)
    # The file source rejects a single-file path, but accepts a glob that matches only that file.
    source_path = (
        path
        if HadoopPath(spark, path).is_folder()
        else table_path(data_dir, f"{{{name}}}", file_format)
    )
    return spark.readStream.load(
        source_path, file_format, SCHEMAS[name], mode="FAILFAST", **options
    )


def replay_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    columns: Sequence[str],
    num_batches: int,
) -> DataFrame:
    """Replay the selected columns of an entire table in approximately `num_batches` micro-batches.

    Micro-batches consist of whole files, so a table with too few files is first redistributed round-robin
    into more. Its rows then arrive out of order, which all of the streaming jobs tolerate.
    """
    df = read_table(spark, data_dir, name).select(*columns)
    num_files = len(df.inputFiles())
    if num_files >= num_batches:
        return stream_table(
            spark, data_dir, name, maxFilesPerTrigger=math.ceil(num_files / num_batches)
        ).select(*columns)
    staging_dir = scratch_path(spark, name)
    batched_df = df.withColumn(
        "delivery", F.pmod(F.monotonically_increasing_id(), F.lit(num_batches))
    )
    batched_df.write.partitionBy("delivery").parquet(staging_dir)
    num_files = len(spark.read.schema(df.schema).parquet(staging_dir).inputFiles())
    return stream_folder(
        spark,
        staging_dir,
        df.schema,
        maxFilesPerTrigger=max(math.ceil(num_files / num_batches), 1),
    )
