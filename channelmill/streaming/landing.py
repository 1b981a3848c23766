"""Streaming curation of landed lines."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelmill.lake import Lake
from channelmill.model import CHANNEL, COMMENT, KINDS, RUN, VIDEO, RecordKind
from channelmill.operators.cleaning import WITHIN_RUN_ORDER, clean
from channelmill.operators.frames import union_all
from channelmill.sinks.keyed import KeyedTable
from channelmill.sources.landing import find_malformed_lines, parse_typed_lines
from channelmill.streaming.runner import run_stream, open_stream
from channelmill.workspace import run_in_parallel

MALFORMED_LINES = "broken_lines"

# Source columns for the `record_text` and `record_count` outputs, by record kind.
_DISPLAY_COLUMNS = {
    CHANNEL: ("channel_name", "total_views"),
    VIDEO: ("title", "view_count"),
    COMMENT: ("text_display", "like_count"),
}


def get_streamed_table(lake: Lake, kind: RecordKind) -> KeyedTable:
    """Return the processed table for `kind`, which deduplicates across batches with the same ordering as `clean`."""
    return lake.keyed_table(
        f"streamed_{kind.processed_table}",
        [kind.id_column, *RUN],
        newest_by=WITHIN_RUN_ORDER,
    )


def curate_lines(lake: Lake, lines: DataFrame) -> None:
    """Parse, clean and upsert valid lines, and quarantine malformed ones."""

    def upsert(kind: RecordKind) -> None:
        cleaned = clean(parse_typed_lines(lines, kind), kind)
        get_streamed_table(lake, kind).upsert(
            cleaned.select(*kind.processed_columns, "line_no")
        )

    quarantine = lake.keyed_table(MALFORMED_LINES, ["workflow", "kind", "line_no"])
    run_in_parallel(
        lake.spark,
        *(partial(upsert, kind) for kind in KINDS),
        lambda: quarantine.upsert(find_malformed_lines(lines)),
    )


def landing_stream_curation(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Curate landed lines incrementally, producing the same result as a single batch run.

    All state lives in the tables, so a file's lines may arrive out of order or arbitrarily late.
    """
    lake = Lake(spark, lake_dir)
    run_stream(
        lake,
        "landing_curation",
        open_stream(lake, data_dir, "landing_lines"),
        partial(curate_lines, lake),
    )
    return union_all(
        get_streamed_table(lake, kind)
        .read()
        .select(
            *RUN,
            F.lit(kind.name).alias("kind"),
            F.col(kind.id_column).alias("record_id"),
            "line_no",
            "published_at",
            F.col(text_col).alias("record_text"),
            F.col(count_col).alias("record_count"),
        )
        for kind, (text_col, count_col) in _DISPLAY_COLUMNS.items()
    )
