"""Helpers for reading corpus tables, building document keys and splitting texts into size-bounded batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from channelmill.functions.columns import named_struct
from channelmill.sources.tables import table_path

# DDL schema fragment for the column produced by `doc_key`.
DOC_KEY_FIELD = "doc struct<doc_id bigint, text_hash bigint>"


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def text_or_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def doc_key(doc_id: Column, text: Column) -> Column:
    """Build the document join key. Unlike the id alone, it is null-safe and distinguishes texts that share an id."""
    return named_struct(
        doc_id=doc_id.cast("bigint"), text_hash=F.xxhash64(text_or_empty(text))
    )


def select_keyed_texts(
    docs: DataFrame, id_col: str, text_col: str, **extra_cols: Column
) -> DataFrame:
    """Select the `doc` key, `text` and `extra_cols`, dropping all other columns to avoid name collisions."""
    return docs.select(
        doc_key(docs[id_col], docs[text_col]).alias("doc"),
        text_or_empty(docs[text_col]).alias("text"),
        *(column.alias(name) for name, column in extra_cols.items()),
    )


def assign_fold(doc_id: Column, num_folds: int) -> Column:
    """Assign a fold using the CRC-32 of the id's string form modulo `num_folds`. Return null for a null id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % num_folds


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most `max_size`. An oversized element gets its own slice."""
    cumulative_sizes = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(sizes):
        stop = max(
            int(
                np.searchsorted(
                    cumulative_sizes,
                    cumulative_sizes[start] - sizes[start] + max_size,
                    "right",
                )
            ),
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = 2**20, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches so each has about `max_bytes` of data in `column`, bounding per-task memory usage."""
    for batch in batches:
        for span in slice_by_size(
            pc.binary_length(batch[column]).to_numpy(), max_bytes
        ):
            yield batch[span]
            pa.default_memory_pool().release_unused()


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Convert element sizes to start offsets, followed by the end offset of the last element."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated UTF-8 bytes and the offsets delimiting each text."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap `values` in a zero-copy Arrow binary array, with one entry per pair of consecutive `offsets`."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(values)]
    )
