import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from channelmill.llm.block_codec import BLOCK_SIZE, decode_blocks, encode_blocks
from channelmill.llm.token_files import ShardReader, read_token_files, write_token_files
from tests.comparison import to_sorted_tuples
from tests.llm.corpus import EDGE_CASE_ROWS, make_df, sort_rows, generate_text


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.tuples(*[st.integers(0, 32)] * 3), min_size=1, max_size=5),
    st.floats(0.001, 1),
)
def test_blocks_round_trip_for_any_bit_width_and_outliers(block_specs, percentile):
    rng, blocks = np.random.default_rng(0), []
    for bit_width, outlier_bit_width, num_outliers in block_specs:
        block = rng.integers(0, 2**bit_width, BLOCK_SIZE)
        block[rng.choice(BLOCK_SIZE, num_outliers)] = 2**outlier_bit_width - 1
        blocks.append(block + rng.integers(0, 2**32 - block.max()))
    data, sizes = encode_blocks(np.concatenate(blocks), percentile)
    assert (
        decode_blocks(data, np.cumsum(sizes) - sizes).tolist()
        == np.concatenate(blocks).tolist()
    )


def test_outlier_is_encoded_as_exception_without_increasing_bit_width():
    values = 1_000 + np.arange(BLOCK_SIZE) % 2
    values[5] = 1_000 + (0x0102 << 1) + 1
    header = [0xE8, 0x03, 0, 0, 1, 1, 2]
    bit_plane = [0b10101010] * 16
    exceptions = [5, 0x02, 0x01]
    assert encode_blocks(values, 0.9)[0].tolist() == header + bit_plane + exceptions
    assert encode_blocks(values, 1.0)[1].tolist() == [7 + 10 * 16]


def test_edge_case_rows_round_trip_in_id_order_with_nulls_last(
    spark, odd, tokenization, plain_ids, tmp_path
):
    write_token_files(odd, str(tmp_path / "with space"), tokenization)
    stored_rows = to_sorted_tuples(
        read_token_files(spark, str(tmp_path / "with space")),
        "start",
        "doc_id",
        "n_tokens",
        "ids",
    )
    starts, doc_ids, sizes, ids = zip(*stored_rows)
    assert list(doc_ids) == [
        *sorted(n for n, _ in EDGE_CASE_ROWS if n is not None),
        None,
        None,
    ]
    assert list(starts) == (np.cumsum(sizes) - sizes).tolist()
    actual = zip(doc_ids, (np.frombuffer(buffer, "<u4").tolist() for buffer in ids))
    assert sort_rows(actual) == sort_rows(
        (n, plain_ids(text)) for n, text in EDGE_CASE_ROWS
    )


def test_shards_support_range_reads_and_orphan_files_are_ignored(
    spark, tokenization, plain_ids, tmp_path
):
    rows = [(n, generate_text(n, 7 * n)) for n in range(40)]
    expected_tokens = [token for _, text in rows for token in plain_ids(text)]
    manifest = write_token_files(
        make_df(spark, rows[::-1]), str(tmp_path), tokenization, shard_tokens=3_000
    )
    shards = to_sorted_tuples(manifest, "file", "first_token", "n_tokens")
    assert len(shards) > 3
    for name, offset, size in shards:
        reader = ShardReader(pa.memory_map(str(tmp_path / "shards" / name)))
        for start, stop in [(0, size), (size // 3, size // 2), (size - 1, size)]:
            assert (
                reader.read(start, stop).tolist()
                == expected_tokens[offset + start : offset + stop]
            )
    # Simulate a truncated shard left behind by a lost task.
    shard_bytes = (tmp_path / "shards" / shards[0][0]).read_bytes()
    (tmp_path / "shards" / "lost.pfor").write_bytes(
        shard_bytes[: len(shard_bytes) // 2]
    )
    assert read_token_files(spark, str(tmp_path)).count() == len(rows)
    with pytest.raises(ValueError):
        ShardReader(pa.memory_map(str(tmp_path / "shards" / "lost.pfor")))


def test_empty_table_is_written_and_existing_output_is_not_overwritten(
    spark, empty, odd, tokenization, tmp_path
):
    write_token_files(empty, str(tmp_path), tokenization)
    assert to_sorted_tuples(read_token_files(spark, str(tmp_path))) == []
    with pytest.raises(AnalysisException):
        write_token_files(odd, str(tmp_path), tokenization)
