"""General-purpose column helpers for safe arithmetic and for avoiding repeated evaluation."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def total(counts: Column | str) -> Column:
    """Sum a group's non-null counts, returning 0 if all are null and null on 64-bit overflow."""
    return F.try_sum(F.coalesce(counts, F.lit(0)))


def decimal_sum(counts: Column) -> Column:
    """Sum as an exact decimal to avoid overflow in the numerator or denominator of a ratio."""
    return F.sum(counts.cast("decimal(28,0)"))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning null if the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def floor_div(value: Column, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity. Exact over the full 64-bit range."""
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, list(conditions) or [F.lit(False)])


def named_struct(**fields: Column | str) -> Column:
    """Build a struct with the given field names. String values are treated as column names."""
    return F.struct(
        *(
            (F.col(v) if isinstance(v, str) else v).alias(name)
            for name, v in fields.items()
        )
    )


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression so that it is evaluated once per row when selected.

    Predicate pushdown inlines an ordinary projection into every filter pushed below it. A filter on a
    generator's output cannot be pushed down, so the value is emitted by a single-row generator.
    """
    return F.explode(F.array(expr))
