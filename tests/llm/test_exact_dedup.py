import hashlib

import pytest

from channelmill.llm.exact_dedup import (
    ExactDeduplicator,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tests.comparison import to_sorted_tuples
from tests.llm.corpus import EDGE_CASE_ROWS, make_df, sort_rows

COLUMNS = "doc_id", "keep_id", "group_size", "kept", "text_sha256"


def reference_duplicate_groups(rows):
    expected = []
    for text in {text or "" for _, text in rows}:
        ids = [
            doc_id
            for (doc_id,) in reversed(
                sort_rows(
                    (doc_id,) for doc_id, doc_text in rows if (doc_text or "") == text
                )
            )
        ]
        digest = hashlib.sha256(text.encode()).hexdigest()
        expected += [
            (doc_id, ids[0], len(ids), rank == 0, digest)
            for rank, doc_id in enumerate(ids)
        ]
    return sort_rows(expected)


@pytest.fixture
def arrive(spark, tmp_path):
    """Provide a function that appends rows to a source directory and returns a deduplicator for it."""

    def append_rows(rows, **options):
        docs_df = make_df(spark, rows).coalesce(2)
        docs_df.write.parquet(str(tmp_path / "new files"), "append")
        return ExactDeduplicator(
            spark,
            str(tmp_path / "new files"),
            docs_df.schema,
            str(tmp_path / "state"),
            **options,
        )

    return append_rows


def test_deduplicates_edge_case_rows(odd):
    assert to_sorted_tuples(find_exact_duplicates(odd)) == reference_duplicate_groups(
        EDGE_CASE_ROWS
    )
    deduped_df = drop_exact_duplicates(odd)
    assert deduped_df.columns == odd.columns
    assert to_sorted_tuples(deduped_df, "doc_id", "text") == sort_rows(
        set(EDGE_CASE_ROWS) - {(1, None), (None, None)}
    )


def test_handles_empty_input(empty):
    assert to_sorted_tuples(drop_exact_duplicates(empty)) == []


def test_respects_filter_on_file_backed_dataframe(spark, arrive):
    source_path = arrive([(1, "a"), (2, "a"), (3, "a")]).source
    assert to_sorted_tuples(
        drop_exact_duplicates(spark.read.parquet(source_path).filter("doc_id < 3"))
    ) == [(2, "a")]


def test_rocksdb_state_recovers_from_failure_between_write_and_commit(
    spark, arrive, tmp_path, monkeypatch
):
    first_batch = [(5, "a"), (6, "b"), (1, "b")]
    second_batch = [(9, "a"), (2, "b"), (3, "c")]
    original_conf = spark.conf.getAll
    original_record = ExactDeduplicator._record
    arrive(first_batch).catch_up()

    def record_then_fail(self, batch):
        original_record(self, batch)
        raise RuntimeError("power cut")

    deduplicator = arrive(second_batch)
    with monkeypatch.context() as patch, pytest.raises(Exception, match="power cut"):
        patch.setattr(ExactDeduplicator, "_record", record_then_fail)
        deduplicator.catch_up()
    deduplicator.catch_up()
    assert to_sorted_tuples(
        deduplicator.decisions(), *COLUMNS
    ) == reference_duplicate_groups(first_batch + second_batch)
    assert "RocksDB" in (tmp_path / "state/checkpoint/offsets/0").read_text()
    assert spark.conf.getAll == original_conf


def test_resolves_hash_collisions_by_comparing_bytes_across_batches(arrive):
    rows = [(n, f"text {n * 7 % 400}") for n in range(900)]
    arrive(rows[500:], key_bytes=1).catch_up()
    deduplicator = arrive(rows[:500], key_bytes=1)
    deduplicator.catch_up(batch_bytes=1)
    assert to_sorted_tuples(
        deduplicator.decisions(), *COLUMNS
    ) == reference_duplicate_groups(rows)
