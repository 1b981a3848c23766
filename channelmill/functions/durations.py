"""Lenient and strict parsers for ISO-8601 duration strings such as `PT4M13S`."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Seconds in each unit of an ISO-8601 duration.
UNIT_SECONDS = {"W": 604_800, "D": 86_400, "H": 3_600, "M": 60, "S": 1}

_ISO_DURATION_PATTERN = (
    r"\AP(?:\d+W|(?=[\dT])(?:\d+D)?(?:T(?=\d)(?:\d+H)?(?:\d+M)?(?:\d+(?:\.\d+)?S)?)?)\z"
)


def _extract_unit_value(duration: Column, unit: str) -> Column:
    """Extract the first number directly before `unit`, returning 0 if absent and null on 64-bit overflow."""
    digits = F.regexp_extract(duration, rf"(?<!\d)(\d++){unit}", 1)
    return F.concat(F.lit("0"), digits).try_cast("bigint")


def _to_seconds(unit_values: Mapping[str, Column]) -> Column:
    return reduce(
        F.try_add,
        (
            F.try_multiply(n, F.lit(UNIT_SECONDS[unit]))
            for unit, n in unit_values.items()
        ),
    )


def total_seconds(duration: Column) -> Column:
    """Leniently parse a duration into seconds, as stored in the processed tables.

    Hours, minutes and seconds are matched anywhere in the string and default to 0, so null returns 0,
    days are ignored and `P1M` is parsed as one minute.
    """
    return _to_seconds(
        {
            unit: F.coalesce(_extract_unit_value(duration, unit), F.lit(0))
            for unit in "HMS"
        }
    )


def strict_seconds(duration: Column) -> Column:
    """Parse a well-formed `PnW` or `P[nD][T[nH][nM][nS]]` into whole seconds. Return null for any other string."""
    truncated = F.regexp_replace(duration, r"\.\d+", "")
    return F.when(
        duration.rlike(_ISO_DURATION_PATTERN),
        _to_seconds({u: _extract_unit_value(truncated, u) for u in UNIT_SECONDS}),
    )


def is_simple_duration(duration: Column) -> Column:
    """Return whether the duration has only integer hours, minutes and seconds, in which case both parsers agree."""
    return duration.isNotNull() & duration.rlike(
        r"\APT(?=\d)(?:\d{1,9}H)?(?:\d{1,9}M)?(?:\d{1,9}S)?\z"
    )
