import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from channelmill.llm.packing import (
    assemble_sequences,
    chunk_documents,
    pack_sequences,
    plan_packing,
)
from tests.comparison import to_records, to_sorted_tuples
from tests.llm.corpus import EDGE_CASE_ROWS, sort_rows


def reference_packing(lengths, capacity):
    """Run the packing algorithm one chunk at a time and return the sorted sequence lengths."""
    large_lengths = sorted(n for n in lengths if 3 * n > capacity)
    seq_lengths = []
    while large_lengths:
        seq_lengths.append(large_lengths.pop())
        if paired_length := max(
            (n for n in large_lengths if seq_lengths[-1] + n <= capacity), default=0
        ):
            large_lengths.remove(paired_length)
            seq_lengths[-1] += paired_length
    for length in sorted((n for n in lengths if 3 * n <= capacity), reverse=True):
        if best_fit := max(
            (
                seq_length
                for seq_length in seq_lengths
                if seq_length + length <= capacity
            ),
            default=0,
        ):
            seq_lengths.remove(best_fit)
        seq_lengths.append(best_fit + length)
    return sorted(seq_lengths)


def get_validated_fills(placements):
    seq_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == seq_lengths[sequence_id]
        seq_lengths[sequence_id] += length
    assert sorted(seq_lengths) == list(range(len(seq_lengths)))
    return sorted(seq_lengths.values())


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.tuples(st.integers(1, 24), st.integers(1, 12)), max_size=15))
def test_histogram_plan_matches_reference_packing(length_counts):
    lengths = [length for length, count in length_counts for _ in range(count)]
    plan = plan_packing(Counter(lengths), 24)
    placements = [
        (
            p.first_sequence + n // p.each,
            p.first_offset + n % p.each * p.length,
            p.length,
        )
        for p in plan
        for n in range(p.pieces)
    ]
    assert get_validated_fills(placements) == reference_packing(lengths, 24)


def test_plan_size_is_bounded_for_a_trillion_chunks():
    rng = random.Random(0)
    counts = {length: rng.randrange(10**9) + 1 for length in range(1, 2049)}
    plan = plan_packing(counts, 2048)
    assert len(plan) < 5 * 2048 and sum(p.pieces for p in plan) == sum(counts.values())


def test_skewed_lengths_and_duplicate_rows_get_distinct_placements(spark):
    lengths = [*random.Random(1).choices(range(1, 101), k=400), *[37] * 200]
    chunks_df = spark.createDataFrame(
        [(n, "old", "kept") for n in lengths], "length int, offset string, `a.b` string"
    )
    packed_df = pack_sequences(chunks_df, 100)
    assert packed_df.columns == ["length", "a.b", "sequence_id", "offset"]
    assert get_validated_fills(
        to_sorted_tuples(packed_df, "sequence_id", "offset", "length")
    ) == reference_packing(lengths, 100)


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(ValueError):
        pack_sequences(spark.createDataFrame([(length,)], "length int"), 10)


def test_edge_case_rows_split_with_short_chunk_first_and_round_trip(
    odd, tokenization, plain_ids
):
    expected = []
    for doc_id, text in EDGE_CASE_ROWS:
        ids = plain_ids(text)
        chunk_ends = range(len(ids), 0, -64)[::-1]
        expected += [
            (doc_id, n, max(end - 64, 0), ids[max(end - 64, 0) : end])
            for n, end in enumerate(chunk_ends)
        ]
    packed_df = pack_sequences(chunk_documents(odd, tokenization, 64), 64)
    assert to_sorted_tuples(
        packed_df, "doc_id", "piece", "start", "length"
    ) == sort_rows((*e[:3], len(e[3])) for e in expected)
    actual = [
        (
            p["doc_id"],
            p["piece"],
            np.frombuffer(row["ids"], "<u4")[p["offset"] :][: p["length"]].tolist(),
        )
        for row in to_records(assemble_sequences(packed_df).filter("length <= 64"))
        for p in row["pieces"]
    ]
    assert sort_rows(actual) == sort_rows(
        (doc_id, n, ids) for doc_id, n, _, ids in expected
    )


def test_empty_input_produces_no_sequences(empty, tokenization):
    assert (
        to_sorted_tuples(
            assemble_sequences(pack_sequences(chunk_documents(empty, tokenization)))
        )
        == []
    )
