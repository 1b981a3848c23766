"""Parsing and serialization of individual JSON Lines records."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Parsing an object with this schema skips all of its values, so only syntax errors are reported.
ANY_OBJECT_SCHEMA = "struct<unused string>"

# Strict JSON, with the parser's string and number length limits lifted.
_READ_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
    "maxNumLen": str(2**31 - 1),
    "columnNameOfCorruptRecord": "complaint",
}
_WRITE_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

_JSON_STRING_PATTERN = r'''"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'''


def is_blank(line: Column | str) -> Column:
    return F.trim(line) == ""


def read_fields(line: Column | str, schema: str) -> Column:
    """Parse the fields in `schema` from a line that is known to be a single JSON object."""
    return F.from_json(line, schema, _READ_OPTIONS)


def parse_line(line: Column, schema: str) -> Column:
    """Parse a line with `schema`, a struct or a map of strings. Pass the result to `get_valid_object`.

    Spark's parser stops after the first value and would accept `{...} junk`. The line is therefore wrapped in
    an array, between two sentinel objects containing its hash. A line that closes the array early cuts off the
    second sentinel, and cannot forge the first in an injected array.
    """
    sentinel = F.concat(F.lit('{"seal":"'), F.xxhash64(line), F.lit('"}'))
    envelope = F.concat(
        F.lit('{"found":['),
        sentinel,
        F.lit(","),
        line,
        F.lit(","),
        sentinel,
        F.lit("]}"),
    )
    element_schema = schema.replace("struct<", "struct<seal string, ", 1)
    return read_fields(envelope, f"found array<{element_schema}>, complaint string")


def get_valid_object(parsed: Column, line: Column, schema: str) -> Column:
    """Return the object from a parsed line, or null if the line is not exactly one JSON object.

    The parser marks a record as corrupt for both syntax errors and type mismatches, but a mismatch only nulls
    the affected field. The few corrupt records are parsed again without field types to distinguish the two.
    """
    first, record, last = (F.get(parsed.found, index) for index in range(3))
    line_hash = F.xxhash64(line).cast("string")
    is_single_value = (
        (F.size(parsed.found) == 3)
        & (first["seal"] == line_hash)
        & (last["seal"] == first["seal"])
    )
    is_well_formed = F.when(parsed.complaint.isNull(), True).otherwise(
        parse_line(line, ANY_OBJECT_SCHEMA).complaint.isNull()
    )
    return F.when(
        is_single_value & is_well_formed,
        record.dropFields("seal") if schema.startswith("struct") else record,
    )


def normalize_values(line: Column | str) -> Column:
    """Replace string field values with empty strings, and the integer part of numeric field values with 0 or 1.

    Field names and JSON types are preserved, and malformed lines stay malformed. Most lines in a file
    normalize to the same string.
    """
    return _replace_values(
        _replace_values(line, '"', _JSON_STRING_PATTERN, '""'),
        "-?[1-9]",
        r"-?\d++",
        "1",
    )


def _replace_values(
    line: Column | str, prefix_pattern: str, value_pattern: str, replacement: str
) -> Column:
    """Replace `value_pattern` in each field value that starts with `prefix_pattern`.

    Each match is anchored to the end of the previous one and consumes whole strings, so none starts inside a string.
    """
    colon_pattern = rf"\s*+:\s*+(?={prefix_pattern})"
    return F.regexp_replace(
        line,
        rf'\G((?:[^"]++|{_JSON_STRING_PATTERN}(?!{colon_pattern}))*+{_JSON_STRING_PATTERN}){colon_pattern}{value_pattern}',
        f"$1:{replacement}",
    )


def json_type(value: Column) -> Column:
    """Infer the JSON type of a field in a normalized line from its `value`, read as a string."""
    return (
        F.when(value.isNull(), "null")
        .when(value == "", "string")
        .when(value.isin("true", "false"), "boolean")
        .when(value.startswith("["), "array")
        .when(value.startswith("{"), "object")
        .when(value.rlike(r"\A-?\d+\z"), "integer")
        .otherwise("number")
    )


def to_json_line(fields: Iterable[Column | str], *, keep_nulls: bool = True) -> Column:
    """Serialize `fields` as a single-line JSON object, with unescaped Unicode and microsecond UTC timestamps."""
    return F.to_json(
        F.struct(*fields),
        {**_WRITE_OPTIONS, "ignoreNullFields": str(not keep_nulls).lower()},
    )
