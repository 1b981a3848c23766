"""Bin-pack tokenized documents into training sequences, splitting only those longer than one sequence."""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterable, Iterator, Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from channelmill.llm.documents import (
    to_binary_array,
    sizes_to_offsets,
    select_keyed_texts,
    split_batches,
)
from channelmill.llm.tokens import TOKENIZE_BATCH_BYTES, Tokenization
from channelmill.operators.skew import salt
from channelmill.workspace import materialize


class Placement(NamedTuple):
    """Assigns `pieces` equal-length chunks, starting at `first_rank`, to consecutive sequences, `each` per sequence."""

    length: int
    first_rank: int
    pieces: int
    each: int
    first_sequence: int
    first_offset: int


def chunk_documents(
    docs_df: DataFrame,
    tokenization: Tokenization,
    capacity: int = 2048,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each row and split it into chunks of `capacity` tokens. Only the first chunk may be shorter.

    Returns `doc_id`, `piece` (zero-based chunk index), `start` (token offset in the document), `length`, and `ids` as
    little-endian uint32 values. Null or empty text yields only the EOS token. Duplicate rows are preserved.
    """
    texts_df = select_keyed_texts(docs_df, id_col, text_col).select(
        "doc.doc_id", "text"
    )
    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return texts_df.mapInArrow(
        partial(_tokenize_and_chunk, tokenization, capacity), schema
    )


def pack_sequences(chunks_df: DataFrame, capacity: int = 2048) -> DataFrame:
    """Assign each chunk a `sequence_id` and an `offset`, leaving no gaps between the chunks of a sequence.

    Existing columns with those names are replaced; all others pass through. Raises `ValueError` if `length` is null or
    outside 1 to `capacity`. Equal-length chunks are ordered by row hash, and duplicate rows get separate positions.

    Equal-length chunks are interchangeable, so the plan is computed from a length histogram with at most
    `capacity` entries. This packs the corpus globally, as tightly as a single-machine implementation would.
    """
    passthrough_cols = [
        f"`{name}`"
        for name in chunks_df.columns
        if name.lower() not in ("sequence_id", "offset")
    ]
    materialized_df = materialize(
        chunks_df.select(
            F.struct(*passthrough_cols).alias("piece"), F.col("length").cast("bigint")
        )
    )
    if not materialized_df.filter(
        F.isnull("length") | ~F.col("length").between(1, capacity)
    ).isEmpty():
        raise ValueError(f"Every piece needs a length from 1 to {capacity}.")
    placements = plan_packing(
        dict(materialized_df.groupBy("length").count().collect()), capacity
    )
    columns = np.array(placements, np.int64).reshape(-1, len(Placement._fields)).T
    plan_df = chunks_df.sparkSession.createDataFrame(
        pa.table(dict(zip(Placement._fields, columns)))
    )
    joined_df = _rank_within_length(materialized_df).join(
        F.broadcast(plan_df), "length"
    )
    return joined_df.filter(
        "rank >= first_rank AND rank < first_rank + pieces"
    ).selectExpr(
        "piece.*",
        "first_sequence + (rank - first_rank) DIV each AS sequence_id",
        "first_offset + (rank - first_rank) % each * length AS offset",
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Aggregate packed `chunk_documents` output into one row per sequence: `length`, `ids` and source `pieces`."""
    chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "piece", "length", "ids"))
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), chunks.alias("members"))
        .select(
            "sequence_id",
            "length",
            F.aggregate(
                "members.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.transform("members", lambda chunk: chunk.dropFields("ids")).alias(
                "pieces"
            ),
        )
    )


def plan_packing(counts: Mapping[int, int], capacity: int) -> list[Placement]:
    """Plan placements for `counts[length]` chunks of each length: pair large chunks, then use best-fit decreasing.

    A sequence holds at most two chunks longer than a third of `capacity`, so pairing the longest with the longest
    that still fits maximises the number of pairs. Smaller chunks then go, longest first, into the smallest gap that fits.

    Sequences with the same layout are tracked as one range. Each length splits off at most two ranges, and each
    placement at least halves a gap, so the plan has O(capacity log capacity) rows regardless of the chunk count.
    """
    remaining = dict(counts)
    plan = []
    next_sequence = 0
    gaps: list[tuple[int, int, int]] = []

    def add_placement(
        length: int,
        per_sequence: int,
        gap: int,
        first_sequence: int,
        num_sequences: int,
    ) -> tuple[int, int, int]:
        plan.append(
            Placement(
                length,
                counts[length] - remaining[length],
                per_sequence * num_sequences,
                per_sequence,
                first_sequence,
                capacity - gap,
            )
        )
        remaining[length] -= per_sequence * num_sequences
        return gap - per_sequence * length, first_sequence, num_sequences

    large_lengths = sorted(length for length in counts if 3 * length > capacity)
    while large_lengths:
        longest = large_lengths[-1]
        num_fitting = bisect_right(
            large_lengths,
            capacity - longest,
            hi=len(large_lengths) - (remaining[longest] == 1),
        )
        lengths = (
            [longest, large_lengths[num_fitting - 1]] if num_fitting else [longest]
        )
        free_range = (
            capacity,
            next_sequence,
            min(remaining[length] // lengths.count(length) for length in lengths),
        )
        for length in lengths:
            free_range = add_placement(length, 1, *free_range)
            if not remaining[length]:
                del large_lengths[bisect_left(large_lengths, length)]
        insort(gaps, free_range)
        next_sequence += free_range[2]

    for length in sorted(counts, reverse=True):
        while remaining[length]:
            best_fit_index = bisect_left(gaps, (length,))
            if best_fit_index == len(gaps):
                gaps.append(
                    (
                        capacity,
                        next_sequence,
                        -(-remaining[length] // (capacity // length)),
                    )
                )
                next_sequence += gaps[-1][2]
            gap, first_sequence, num_sequences = gaps.pop(best_fit_index)
            per_sequence = min(gap // length, remaining[length])
            num_used = min(num_sequences, remaining[length] // per_sequence)
            insort(
                gaps, add_placement(length, per_sequence, gap, first_sequence, num_used)
            )
            if num_used < num_sequences:
                insort(gaps, (gap, first_sequence + num_used, num_sequences - num_used))
    return plan


def _rank_within_length(chunks_df: DataFrame) -> DataFrame:
    """Rank the chunks of each length from 0. Lengths are salted to avoid skew, with a rank offset per salt bucket."""
    salted_df = chunks_df.withColumn("order", F.xxhash64("piece")).withColumn(
        "share", salt(chunks_df, "order")
    )
    bucket_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("share")
    ) - F.col("count")
    offsets_df = (
        salted_df.groupBy("length", "share")
        .count()
        .select("length", "share", bucket_offset.alias("earlier"))
    )
    local_rank = (
        F.row_number().over(Window.partitionBy("length", "share").orderBy("order")) - 1
    )
    return salted_df.join(offsets_df, ["length", "share"]).select(
        "piece", "length", (F.col("earlier") + local_rank).alias("rank")
    )


def _tokenize_and_chunk(
    tokenization: Tokenization, capacity: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoder = tokenization.encoder()
    for batch in split_batches(batches, TOKENIZE_BATCH_BYTES):
        ids, doc_offsets = encoder.encode(batch["text"])
        chunk_counts = -(-np.diff(doc_offsets) // capacity)
        doc_indices = np.repeat(np.arange(len(batch)), chunk_counts)
        chunk_indices = (
            np.arange(len(doc_indices)) - sizes_to_offsets(chunk_counts)[doc_indices]
        )
        chunk_offsets = np.append(
            0,
            doc_offsets[doc_indices + 1]
            - (chunk_counts[doc_indices] - 1 - chunk_indices) * capacity,
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "piece": chunk_indices.astype(np.int32),
                "start": chunk_offsets[:-1] - doc_offsets[doc_indices],
                "length": np.diff(chunk_offsets),
                "ids": to_binary_array(ids, chunk_offsets),
            }
        )
