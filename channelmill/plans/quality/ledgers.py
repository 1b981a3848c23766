"""Audits of landed data: rows dropped during cleaning, duplicate keys and column profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelmill.functions.columns import (
    evaluate_once,
    safe_divide,
    named_struct,
    total,
)
from channelmill.functions.durations import is_simple_duration, strict_seconds
from channelmill.functions.times import parse_time, utc_week
from channelmill.model import RUN, VIDEO, RecordKind
from channelmill.operators.cleaning import current_rows
from channelmill.operators.frames import union_kinds, union_all
from channelmill.operators.skew import lookup
from channelmill.sources.tables import read_all_landed, read_landed
from channelmill.workspace import materialize

_DROP_REASONS = ("missing_id", "missing_time", "unreadable_time")


def _with_drop_reason(landed: DataFrame, kind: RecordKind) -> DataFrame:
    drop_reason = F.when(F.col(kind.id_column).isNull(), "missing_id")
    if kind.needs_time:
        drop_reason = drop_reason.when(F.col("published_at").isNull(), "missing_time")
        drop_reason = drop_reason.when(
            parse_time("published_at").isNull(), "unreadable_time"
        )
    return landed.select(
        *RUN,
        F.col(kind.id_column).alias("record_id"),
        evaluate_once(drop_reason).alias("loss"),
    )


def cleaning_row_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per run and kind by cleaning outcome: missing id, missing or invalid timestamp, duplicate, or kept."""
    rows = union_kinds(
        {
            kind: _with_drop_reason(landed, kind)
            for kind, landed in read_all_landed(spark, data_dir).items()
        }
    )
    is_valid = F.col("loss").isNull()
    distinct_valid_count = F.count_distinct(F.when(is_valid, F.col("record_id")))
    return rows.groupBy(*RUN, "kind").agg(
        F.count("*").alias("rows_read"),
        *(
            F.count_if(F.col("loss") == reason).alias(reason)
            for reason in _DROP_REASONS
        ),
        (F.count_if(is_valid) - distinct_valid_count).alias("repeats"),
        distinct_valid_count.alias("rows_kept"),
    )


def _get_record_versions(landed: DataFrame, kind: RecordKind) -> DataFrame:
    version = F.array(*(F.col(name).cast("string") for name in kind.fields))
    rows = landed.select(
        *RUN,
        F.col(kind.id_column).alias("record_id"),
        "published_at",
        version.alias("version"),
    )
    return rows.filter(F.col("record_id").isNotNull())


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate ids within each run, with their row counts and distinct version counts.

    An id is `ambiguous` if the rows with its latest `published_at` differ, leaving line order as the only tiebreaker.
    """
    rows = union_kinds(
        {
            kind: _get_record_versions(landed, kind)
            for kind, landed in read_all_landed(spark, data_dir).items()
        }
    )
    key_columns = ["kind", *RUN, "record_id"]
    # Find duplicate keys first so that only their rows are compared field by field.
    duplicate_keys = materialize(
        rows.groupBy(*key_columns).count().filter("count > 1").drop("count")
    )
    version_counts = (
        lookup(rows, duplicate_keys, key_columns, "left_semi")
        .groupBy(*key_columns, "published_at", "version")
        .count()
    )
    counts_by_time = version_counts.groupBy(
        *key_columns, parse_time("published_at").alias("time")
    ).agg(F.sum("count").alias("copies"), F.count("*").alias("versions"))
    return counts_by_time.groupBy(*key_columns).agg(
        F.sum("copies").alias("copies"),
        F.sum("versions").alias("versions"),
        (F.max_by("versions", F.struct("time")) > 1).alias("ambiguous"),
    )


def _count_weekly_values(
    landed: DataFrame, kind: RecordKind, sql_type: str, default: str | int
) -> DataFrame:
    """Count occurrences by week, column and value for columns of `sql_type`, without casting the values."""
    column_names = kind.fields_of_type(sql_type)
    weekly_rows = landed.withColumn("week_start", utc_week("ingested_at"))
    unpivoted = weekly_rows.select(
        "week_start", F.posexplode(F.array(*column_names)).alias("field_no", "value")
    )
    value_counts = unpivoted.groupBy(*unpivoted.columns).count()
    return value_counts.select(
        F.lit(kind.name).alias("kind"),
        F.lit(column_names)[F.col("field_no")].alias("column_name"),
        "week_start",
        F.col("value").isNull().alias("is_null"),
        (F.col("value") == default).alias("is_default"),
        "count",
    )


def column_completeness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each landed column by week, counting nulls, defaults (empty string or zero) and distinct values."""
    value_counts = union_all(
        _count_weekly_values(landed, kind, sql_type, default)
        for kind, landed in read_all_landed(spark, data_dir).items()
        for sql_type, default in {"string": "", "bigint": 0}.items()
    )
    row_count = F.sum("count")
    null_count, default_count = (
        total(F.when(F.col(flag), F.col("count"))) for flag in ("is_null", "is_default")
    )
    return value_counts.groupBy("kind", "column_name", "week_start").agg(
        row_count.alias("row_count"),
        null_count.alias("null_count"),
        default_count.alias("default_count"),
        F.count_if(~F.col("is_null")).alias("distinct_count"),
        safe_divide(row_count - null_count, row_count).alias("completeness"),
    )


def strict_duration_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List videos whose duration fails strict ISO-8601 parsing or differs from the stored `total_seconds`."""
    parsed_durations = named_struct(
        total_seconds="total_seconds", strict_seconds=strict_seconds(F.col("duration"))
    )
    strict_duration = F.col("strict_seconds")
    problem = F.when(strict_duration.isNull(), "unreadable").when(
        ~strict_duration.eqNullSafe(F.col("total_seconds")), "misread"
    )
    return (
        current_rows(read_landed(spark, data_dir, VIDEO), VIDEO)
        .filter(~is_simple_duration(F.col("duration")))
        .select(
            "video_id", "duration", evaluate_once(parsed_durations).alias("readings")
        )
        .select("video_id", "duration", "readings.*")
        .withColumn("problem", problem)
        .filter(F.col("problem").isNotNull())
    )
