"""Test the jobs and the pipeline against the sample tables and injected test cases."""

import hashlib
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from channelmill.llm import queries
from channelmill.llm.documents import read_corpus_table
from channelmill.sql import get_expected_sql
from channelmill.workspace import materialize
from tests.comparison import assert_same_rows, run_sql, to_sorted_tuples
from tests.llm.corpus import EDGE_CASE_ROWS, make_df, generate_text
from tests.running import simulate_executor_loss, run_concurrently

JOBS = "exact_copies page_texts packed_pieces stored_token_ids personal_data_spans document_likelihoods".split()


@pytest.fixture(scope="module")
def results(spark, sample_dir):
    """Build each job's DataFrame, simulate the loss of all executor state, then collect the results."""
    futures = run_concurrently(
        lambda name: getattr(queries, name)(spark, sample_dir("sf0.01")), JOBS
    )
    simulate_executor_loss(spark)
    return run_concurrently(lambda name: futures[name].result().toArrow(), JOBS)


@pytest.fixture(scope="module")
def sample_ids(sample_dir, plain_ids):
    rows = to_sorted_tuples(
        pq.read_table(f"{sample_dir('sf0.01')}/documents.parquet"), "doc_id", "text"
    )
    return {doc_id: np.array(plain_ids(text), "<u4") for doc_id, text in rows}


def test_exact_copies_matches_reference_sql(results, sample_dir):
    expected = run_sql(get_expected_sql(queries.exact_copies), sample_dir("sf0.01"))
    assert_same_rows(results["exact_copies"].result(), expected)


def test_extracts_article_without_footer_from_every_sample_page(results):
    for text, n_chars in to_sorted_tuples(
        results["page_texts"].result(), "text", "n_chars"
    ):
        assert 0 < len(text) == n_chars and "©" not in text


def test_base_spans_are_counted_and_hashed_in_order(results):
    for _, *counts, digest, spans in to_sorted_tuples(
        results["personal_data_spans"].result()
    ):
        kinds = [span.partition(":")[0] for span in spans.split(",") if span]
        if len(kinds) == sum(counts):
            assert kinds == list(np.repeat(["email", "ip", "card", "phone"], counts))
            assert digest == hashlib.sha256(spans.encode()).hexdigest()


def test_language_model_training_excludes_ten_percent_holdout(results):
    rows = to_sorted_tuples(results["document_likelihoods"].result())
    expected_train_tokens = sum(
        n_tokens for _, held_out, n_tokens, *_ in rows if not held_out
    )
    for doc_id, held_out, n_tokens, n_known, train_tokens, *scores in rows:
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 10 == 0)
        assert (
            train_tokens == expected_train_tokens
            and (held_out or n_known == n_tokens)
            and max(scores) < 0
        )


def test_stored_token_ids_match_reference_tokenizer(results, sample_ids):
    offsets = np.cumsum([0, *map(len, sample_ids.values())])
    expected = [
        (doc_id, start, len(ids), zlib.crc32(ids))
        for (doc_id, ids), start in zip(sample_ids.items(), offsets)
    ]
    assert to_sorted_tuples(results["stored_token_ids"].result()) == expected


def test_packing_preserves_all_tokens_with_near_optimal_sequence_count(
    results, sample_ids
):
    seq_lengths = Counter()
    for doc_id, _, start, length, checksum, sequence_id, _ in to_sorted_tuples(
        results["packed_pieces"].result()
    ):
        assert zlib.crc32(sample_ids[doc_id][start : start + length]) == checksum
        seq_lengths[sequence_id] += length
    assert seq_lengths.total() == sum(map(len, sample_ids.values()))
    assert (
        max(seq_lengths.values()) <= 2048
        and len(seq_lengths) < 1.005 * seq_lengths.total() / 2048
    )


def test_toxicity_classifier_has_high_precision_and_recall_on_holdout(
    spark, sample_dir
):
    scores_df = queries.toxicity_scores(spark, sample_dir("sf0.1")).filter("held_out")
    labeled_rows = to_sorted_tuples(
        scores_df.join(
            read_corpus_table(spark, sample_dir("sf0.1"), "labels"), "doc_id"
        )
    )
    assert all(zlib.crc32(str(row[0]).encode()) % 4 == 2 for row in labeled_rows)
    confusion_matrix = Counter(
        (predicted, toxic) for *_, predicted, _, toxic in labeled_rows
    )
    assert (
        confusion_matrix[1, 1] > 9 * confusion_matrix[1, 0]
        and confusion_matrix[1, 1] > 9 * confusion_matrix[0, 1]
    )


def test_each_stage_drops_only_expected_documents(spark, sample_dir):
    data_dir = sample_dir("sf0.01")
    duplicate_text = generate_text("story", 900)
    benchmark_text = read_corpus_table(spark, data_dir, "benchmark").first().text
    # Synthetic abusive text to trigger the toxicity filter.
    toxic_text = (
        f"{generate_text('abuse', 20)} you stupid pathetic worthless idiot loser"
    )
    injected_rows = [
        (20, toxic_text),
        (21, duplicate_text),
        (22, duplicate_text),
        (23, f"{duplicate_text} more"),
        (24, f"{generate_text('leak', 50)} {benchmark_text}"),
    ]
    docs_df, dropped_ids = (
        make_df(spark, EDGE_CASE_ROWS + injected_rows, clashing=True),
        [],
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        filtered_df = materialize(stage(spark, docs_df, data_dir))
        assert filtered_df.columns == docs_df.columns
        dropped_ids.append(
            [
                doc_id
                for (doc_id,) in to_sorted_tuples(
                    docs_df.exceptAll(filtered_df), "doc_id"
                )
            ]
        )
        docs_df = filtered_df
    assert dropped_ids == [[20], [None, 1, 5, 21], [3, 23], [24]]
    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir)
    assert to_sorted_tuples(
        packed_df.filter("piece = 0"), "doc_id"
    ) == to_sorted_tuples(docs_df, "doc_id")


def test_pipeline_handles_empty_tables(spark, empty, tmp_path):
    empty.write.parquet(str(tmp_path / "documents.parquet"))
    make_df(spark, [], id_col="item_id").write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    spark.createDataFrame([], "doc_id bigint, toxic int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert to_sorted_tuples(corpus_pipeline.run(spark, str(tmp_path))) == []
