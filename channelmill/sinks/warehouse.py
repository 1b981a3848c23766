"""Warehouse table schemas, and transformations that conform processed rows to them.

Each artist has a logical table `<slug>_<kind>`. They are stored as one table per kind, sorted by artist
within each ingestion day: slugs are not valid table names, and a table per artist would not scale.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from channelmill.functions.columns import any_of
from channelmill.functions.times import utc_date
from channelmill.model import CHANNEL, COMMENT, RUN, VIDEO, RecordKind
from channelmill.sinks.runs import RunTables

INGEST_DATE = "ingest_date"

# Column names and SQL types for each warehouse table, in schema order.
COLUMNS = {
    CHANNEL: {
        "published_at": "timestamp",
        "video_count": "bigint",
        "total_views": "bigint",
        "channel_id": "string",
        "subscriber_count": "bigint",
        "channel_name": "string",
    },
    VIDEO: {**VIDEO.fields, "published_at": "timestamp", "total_seconds": "bigint"},
    COMMENT: {**COMMENT.fields, "published_at": "timestamp"},
}


def table_name(kind: RecordKind) -> str:
    return f"warehouse_{kind.name}"


def required_columns(kind: RecordKind) -> list[str]:
    return [kind.id_column, "published_at"]


def find_null_violations(rows: DataFrame, kind: RecordKind) -> DataFrame:
    """Return a `null_rows` count for each run and required column with nulls. These runs cannot be loaded."""
    null_checks = {name: F.col(name).isNull() for name in required_columns(kind)}
    null_columns = F.array_compact(
        F.array(*(F.when(is_null, name) for name, is_null in null_checks.items()))
    )
    return (
        rows.filter(any_of(null_checks.values()))
        .select(
            *RUN,
            F.lit(kind.name).alias("kind"),
            F.explode(null_columns).alias("column_name"),
        )
        .groupBy(*RUN, "kind", "column_name")
        .agg(F.count("*").alias("null_rows"))
    )


def declared_columns(kind: RecordKind) -> list[Column]:
    """Return the table's columns cast to their declared types. A null in a required column fails the write.

    Parquet tables accept `NOT NULL` without enforcing it, so the check is part of the expression.
    """
    exprs = {
        name: f"CAST({name} AS {sql_type})" for name, sql_type in COLUMNS[kind].items()
    }
    for name in required_columns(kind):
        exprs[name] = (
            f"coalesce({exprs[name]}, raise_error('{table_name(kind)}.{name} is required'))"
        )
    return [F.expr(f"{expr} AS {name}") for name, expr in exprs.items()]


def to_warehouse_rows(rows: DataFrame, kind: RecordKind) -> DataFrame:
    """Apply the warehouse schema and layout for `kind` to processed rows, which must include `artist_name_slug`."""
    ingest_date = utc_date("ingested_at").alias(INGEST_DATE)
    return by_day_and_artist(
        rows.select(*declared_columns(kind), "artist_name_slug", *RUN, ingest_date)
    )


def by_day_and_artist(rows: DataFrame) -> DataFrame:
    """Repartition and sort a published table. Tables without `ingest_date` are returned unchanged.

    Range partitioning by weekday, artist and ID spreads a skewed day or artist across tasks while keeping each
    artist in few files. It also colocates a year's weekly snapshots of a record, so their repeated text
    compresses to roughly one copy in the shuffle.
    """
    if INGEST_DATE not in rows.columns:
        return rows
    id_columns = [kind.id_column for kind in COLUMNS if kind.id_column in rows.columns]
    range_keys = [
        F.year(INGEST_DATE),
        F.weekday(INGEST_DATE),
        "artist_name_slug",
        *id_columns,
        "workflow",
    ]
    return sorted_in_place(rows.repartitionByRange(*range_keys))


def sorted_in_place(rows: DataFrame) -> DataFrame:
    """Apply the sort order of `by_day_and_artist` to already partitioned rows, without a shuffle."""
    return (
        rows.sortWithinPartitions(INGEST_DATE, "artist_name_slug")
        if INGEST_DATE in rows.columns
        else rows
    )


def get_artist_rows(tables: RunTables, slug: str, kind: RecordKind) -> DataFrame:
    """Read the logical table `<slug>_<kind>`. The sort order lets Parquet skip the other artists' rows."""
    artist_df = tables.read(table_name(kind)).filter(F.col("artist_name_slug") == slug)
    return artist_df.select(*COLUMNS[kind], INGEST_DATE)
