"""Timestamp parsing and date arithmetic that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400
MICROS_PER_DAY = SECONDS_PER_DAY * MICROS_PER_SECOND
MICROS_PER_WEEK = 7 * MICROS_PER_DAY

_YEAR_PATTERN = r"\A(?!0000)\d{4}"
_DATETIME_PATTERN = _YEAR_PATTERN + r"-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d+)?"
_START_OF_YEAR = "0000-01-01T00:00:00Z"


def parse_time(text: Column | str) -> Column:
    """Parse an ISO-8601 string into a timestamp, returning null if it is invalid.

    Surrounding spaces are ignored, a missing offset defaults to UTC, and a year, month or date resolves to its start.
    The format is validated first because a plain cast also accepts ambiguous input such as `12:30` (assuming today).
    """
    text = F.trim(text)
    with_offset = (
        F.when(
            _is_api_timestamp_format(text)
            | text.rlike(_DATETIME_PATTERN + r"(?:Z|[+-]\d\d:\d\d)\z"),
            text,
        )
        .when(text.rlike(_DATETIME_PATTERN + r"\z"), F.concat(text, F.lit("Z")))
        .when(
            text.rlike(_YEAR_PATTERN + r"(?:-\d\d){0,2}\z"),
            F.overlay(F.lit(_START_OF_YEAR), text, 1),
        )
    )
    return with_offset.try_cast("timestamp")


def _is_api_timestamp_format(text: Column) -> Column:
    """Nearly all times look like `2024-05-06T07:08:09Z`. Knowing them without a pattern halves the cost."""
    has_delimiters = (
        (F.instr(text, "-") == 5) & (F.instr(text, "T") == 11) & text.endswith("Z")
    )
    return (F.octet_length(text) == 20) & has_delimiters & (text > "0001")


def utc_date(instant: Column | str) -> Column:
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(instant) / SECONDS_PER_DAY).cast("int")
    )


def utc_week(instant: Column | str) -> Column:
    """Return the Monday of the timestamp's week in UTC."""
    return F.trunc(utc_date(instant), "week")


def local_week_start(instant: Column | str, time_zone: str) -> Column:
    """Return the Monday of the timestamp's week in `time_zone`."""
    return utc_week(F.from_utc_timestamp(instant, time_zone))


def micros_between(start: Column | str, end: Column | str) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)
