"""Helpers for running streaming queries and upserting their output into tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from channelmill.lake import Lake
from channelmill.settings import TRIGGER_SECONDS
from channelmill.sinks.keyed import KeyedTable
from channelmill.sources.replay import replay_table, stream_table

REPLAY_BATCHES = 3
# Approximate micro-batch size limit for persistent streams, so an interrupted catch-up loses little work.
BATCH_BYTES = 256 * 1024**3


def open_stream(
    lake: Lake,
    data_dir: str,
    name: str,
    columns: Sequence[str] = ("*",),
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Read an input table as a stream. A persistent checkpoint must track the source files, not a replayed copy."""
    if lake.is_lasting:
        return stream_table(
            lake.spark, data_dir, name, maxBytesPerTrigger=BATCH_BYTES
        ).select(*columns)
    return replay_table(lake.spark, data_dir, name, columns, batches)


def with_optional_watermark(
    stream: DataFrame, event_time_col: str, lateness: str | None
) -> DataFrame:
    """Bound state with a watermark of `lateness` (e.g. `7 days`), at the cost of later rows. None keeps every row."""
    return (
        stream if lateness is None else stream.withWatermark(event_time_col, lateness)
    )


def run_stream(
    lake: Lake,
    name: str,
    stream: DataFrame,
    process_batch: Callable[[DataFrame], None],
    mode: str = "append",
) -> None:
    """Call `process_batch` on each available micro-batch, then stop unless configured to keep running.

    Spark replays an uncommitted batch on restart, so `process_batch` must be idempotent. If no batch has ever
    been committed, it is called with an empty one so that its output tables are created.
    """
    trigger_seconds = TRIGGER_SECONDS.get(lake.spark)
    trigger = (
        {"processingTime": f"{trigger_seconds} seconds"}
        if trigger_seconds and lake.is_lasting
        else {"availableNow": True}
    )
    query = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(lambda batch, _: process_batch(batch))
        .option("checkpointLocation", lake.path(f"checkpoints/{name}"))
        .trigger(**trigger)
        .start()
    )
    query.awaitTermination()
    if not lake.has(f"checkpoints/{name}/commits/*"):
        process_batch(lake.spark.createDataFrame([], stream.schema))


def upsert_streaming_aggregate(
    lake: Lake, table: KeyedTable, aggregate: DataFrame
) -> DataFrame:
    """Keep `table` in sync with a streaming aggregate by upserting the groups updated in each micro-batch."""
    run_stream(lake, table.name, aggregate, table.upsert, mode="update")
    return table.read()
