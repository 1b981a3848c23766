"""Column expressions for tags, counts and words in text extracted from the API."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def join_tags(tags: Column) -> Column:
    """Serialize tags to the landing format: comma-separated without escaping, or an empty string if there are none."""
    return F.coalesce(F.array_join(tags, ","), F.lit(""))


def tag_set(tags: Column | str) -> Column:
    """Split a comma-separated tag string into distinct, non-empty, lowercase tags with surrounding spaces trimmed."""
    return F.array_distinct(
        F.array_remove(
            F.transform(F.split(F.lower(tags), ","), lambda tag: F.trim(tag)), ""
        )
    )


def is_bad_count(text: Column) -> Column:
    """Return whether an API count string is non-null but not an unsigned integer of at most 18 digits."""
    return text.isNotNull() & ~text.rlike(r"\A\d{1,18}\z")


def count_or_zero(text: Column) -> Column:
    """Cast an API count string to bigint. Counts hidden by their owner are omitted by the API and default to 0."""
    return F.coalesce(text, F.lit("0")).try_cast("bigint")


def words(text: Column | str) -> Column:
    """Tokenize comment text in any script into lowercase words, after stripping HTML tags, entities and URLs."""
    plain_text = F.regexp_replace(text, r"<[^<>]*>|&#?\w+;|https?://\S+", " ")
    return F.regexp_extract_all(
        F.lower(plain_text), F.lit(r"\p{L}[\p{L}\p{M}\p{N}]*"), 0
    )
