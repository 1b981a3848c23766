"""Helpers for comparing DataFrames with SQL query results."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from channelmill.sql import expand_statement


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'Pacific/Auckland'")
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
            )
        return connection.sql(expand_statement(statement)).to_arrow_table()


def to_naive_utc(table: pa.Table) -> pa.Table:
    """Cast all timestamp columns to timezone-naive UTC."""
    columns = [
        c.cast(pa.timestamp("us")) if pa.types.is_timestamp(c.type) else c
        for c in table.columns
    ]
    return pa.table(columns, names=table.column_names)


def to_records(table: DataFrame | pa.Table) -> list[dict]:
    return to_naive_utc(
        table.toArrow() if isinstance(table, DataFrame) else table
    ).to_pylist()


def to_sorted_tuples(table: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return the rows as tuples in a deterministic order, optionally selecting only `columns`."""
    rows = [tuple(row[name] for name in columns or row) for row in to_records(table)]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def _values_equal(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return a == b


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, order and types match, and that the rows match in any order."""
    actual, expected = (
        to_naive_utc(t.toArrow() if isinstance(t, DataFrame) else t)
        for t in (actual, expected)
    )
    actual_fields, expected_fields = (
        [(field.name, field.type.id) for field in t.schema] for t in (actual, expected)
    )
    assert (
        actual_fields == expected_fields
    ), f"got {actual.schema}, expected {expected.schema}"
    sort_columns = sorted(
        actual.column_names, key=lambda name: pa.types.is_floating(actual[name].type)
    )
    actual_rows, expected_rows = (
        to_sorted_tuples(table, *sort_columns) for table in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{sort_columns}: got {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(expected_rows)
