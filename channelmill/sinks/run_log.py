"""Structured JSON Lines logging, written through Spark so that it scales to any number of runs."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from channelmill.files import HadoopPath
from channelmill.functions.json_lines import to_json_line

COMMON_FIELDS = "timestamp timestamp, log_level string, service string, correlation_id string, message string"


def format_log_line(common: dict[str, Column], extra: dict[str, Column]) -> Column:
    """Serialize all `common` fields, including nulls, and the non-null `extra` fields as one JSON object."""
    base_json = to_json_line(value.alias(name) for name, value in common.items())
    if not extra:
        return base_json
    extra_json = to_json_line(
        (value.alias(name) for name, value in extra.items()), keep_nulls=False
    )
    members = [
        F.nullif(F.regexp_extract(part, r"(?s)\{(.*)\}", 1), F.lit(""))
        for part in (base_json, extra_json)
    ]
    return F.concat(F.lit("{"), F.concat_ws(",", *members), F.lit("}"))


def build_log_records(
    rows: DataFrame,
    service: str,
    level: Column | str,
    message: Column | str,
    **extra: Column,
) -> DataFrame:
    """Build one log record per row, with the current timestamp and the row's `workflow` as its correlation ID."""
    common = {
        "timestamp": F.current_timestamp(),
        "log_level": F.lit(level),
        "service": F.lit(service),
        "correlation_id": F.col("workflow"),
        "message": F.lit(message),
    }
    return rows.select(format_log_line(common, extra).alias("line"))


class RunLog:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def exists(self) -> bool:
        return HadoopPath(self.spark, self.root).exists()

    def append(self, *records: DataFrame) -> None:
        """Append log records. Each call writes to a unique directory, so jobs can log concurrently."""
        reduce(DataFrame.union, records).write.text(f"{self.root}/{uuid.uuid4().hex}")

    def read(self, *extra_fields: str) -> DataFrame:
        """Read the log with the common fields plus `extra_fields`, given as `name type` DDL strings."""
        schema = ", ".join([COMMON_FIELDS, *extra_fields])
        return self.spark.read.schema(schema).json(self.root, recursiveFileLookup=True)
