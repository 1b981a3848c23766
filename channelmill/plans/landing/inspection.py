"""Data quality checks that compare the landed lines with the declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelmill.functions.columns import any_of, evaluate_once
from channelmill.functions.json_lines import json_type, normalize_values, read_fields
from channelmill.functions.times import parse_time
from channelmill.lake import Lake
from channelmill.model import KINDS, RUN, RecordKind
from channelmill.operators.frames import union_all
from channelmill.sources.landing import parse_lines, parse_typed_lines
from channelmill.sources.tables import read_table

LINE_QUARANTINE = "line_quarantine"


def find_invalid_lines(lines: DataFrame, kind: RecordKind) -> DataFrame:
    """Return the lines of one kind that cleaning would drop or corrupt, with a `reason` and a `dropped` flag."""
    count_fields = kind.fields_of_type("bigint")
    # Missing and mistyped counts both parse as null. Read as strings, only missing counts are null.
    counts_as_strings = read_fields(
        "line_text", ", ".join(f"{name} string" for name in count_fields)
    )
    has_type_mismatch = any_of(
        F.when(F.col(name).isNull(), counts_as_strings[name].isNotNull())
        for name in count_fields
    )
    reason = (
        F.when(F.col("broken"), "broken")
        .when(F.col(kind.id_column).isNull(), "missing_id")
        .when(parse_time("published_at").isNull(), "bad_time")
        .when(has_type_mismatch, "wrong_type")
    )
    drop_reasons = ["broken", "missing_id", *(["bad_time"] if kind.needs_time else [])]
    return (
        parse_typed_lines(lines, kind)
        .withColumn("reason", evaluate_once(reason))
        .filter(F.col("reason").isNotNull())
        .select(
            *RUN,
            "kind",
            "line_no",
            "reason",
            F.col("reason").isin(drop_reasons).alias("dropped"),
            "line_text",
        )
    )


def quarantine_bad_lines(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    workflow: str | None = None,
) -> DataFrame:
    """Quarantine every landed line that cleaning would silently drop or corrupt, with its location and reason."""
    lines = read_table(spark, data_dir, "landing_lines", workflow)
    invalid_lines = union_all(find_invalid_lines(lines, kind) for kind in KINDS)
    return Lake(spark, lake_dir).replace_runs(LINE_QUARANTINE, lines, invalid_lines)


def landing_schema_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the fields and JSON types in the landed files, and flag drift from the declared schemas.

    Each file's lines are first grouped by JSON structure, so only the few distinct structures are parsed.
    """
    lines = read_table(spark, data_dir, "landing_lines").withColumn(
        "line_text", evaluate_once(normalize_values("line_text"))
    )
    structure_counts = lines.groupBy("kind", "workflow", "line_text").agg(
        F.count("*").alias("lines"), F.min("ingested_at").alias("ingested_at")
    )
    fields = (
        parse_lines(structure_counts, "map<string, string>")
        .select("*", F.explode("object").alias("field_name", "value"))
        .withColumn("json_type", json_type(F.col("value")))
    )
    field_stats = fields.groupBy("kind", "field_name", "json_type").agg(
        F.sum("lines").alias("line_count"),
        F.count_distinct("workflow").alias("run_count"),
        F.min("ingested_at").alias("first_seen_at"),
    )
    declared_type = F.coalesce(
        *(
            F.when(
                (F.col("kind") == kind.name)
                & F.col("field_name").isin(kind.fields_of_type(sql_type)),
                expected_type,
            )
            for kind in KINDS
            for sql_type, expected_type in {
                "string": "string",
                "bigint": "integer",
            }.items()
        )
    )
    drift = (
        F.when(declared_type.isNull(), "unknown_field")
        .when(F.col("json_type").isin(F.lit("null"), declared_type), "none")
        .otherwise("wrong_type")
    )
    return field_stats.withColumn("drift", drift)
