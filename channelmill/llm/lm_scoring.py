"""Score documents by their likelihood under a unigram subword model, marginalised over all segmentations.

Each text is ASCII-lowercased, split into words on ASCII whitespace, and terminated by an EOS token. Pieces never
cross word boundaries, so a document's lattice is the product of its word lattices (Kudo, 2018), and the forward
algorithm runs once per distinct word in the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from channelmill.llm.documents import (
    sizes_to_offsets,
    select_keyed_texts,
    split_batches,
)
from channelmill.llm.lattice import Lattice, PieceTrie
from channelmill.operators.skew import lookup
from channelmill.settings import SHUFFLE_TASKS
from channelmill.workspace import materialize, staging

_TEXT_BYTES, _LATTICE_BYTES = 2**23, 2**16
_BYTES_PER_ENTRY = 32
# Per-word values that are summed for each document.
_SCORE_COLUMNS = ["known", "log_count", "score"]


@dataclass(frozen=True)
class SubwordModel:
    """Unigram model holding the natural log probability of each subword piece, with the EOS token last."""

    trie: PieceTrie
    log_weights: np.ndarray

    @classmethod
    def from_scores(
        cls, scores: dict[bytes, float], eos_probability: float = 1e-3
    ) -> SubwordModel:
        """Normalise piece log scores. A space marks a word start; missing single bytes get the minimum score."""
        scores = {bytes([byte]): min(scores.values()) for byte in range(256)} | scores
        log_weights = np.array(list(scores.values()))
        log_weights += math.log1p(-eos_probability) - np.logaddexp.reduce(log_weights)
        return cls(
            PieceTrie.of(list(scores)),
            np.append(log_weights, math.log(eos_probability)),
        )

    @classmethod
    def from_file(cls, path: str) -> SubwordModel:
        """Load pieces and scores from a SentencePiece model file without modifying it.

        Unigram model scores are already log probabilities. BPE model scores are negated integer ranks, which
        are converted to probabilities using Zipf's law.
        """
        processor = SentencePieceProcessor(model_file=path)
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        piece_ids = [
            i
            for i in range(len(processor))
            if not any(check(i) for check in special_checks)
        ]
        scores = np.array([processor.get_score(i) for i in piece_ids])
        if np.all(scores == np.round(scores)):
            scores = -np.log1p(np.argsort(np.argsort(-scores, kind="stable")))
        pieces = (
            processor.id_to_piece(i).replace("▁", " ").encode() for i in piece_ids
        )
        return cls.from_scores(dict(zip(pieces, scores.tolist())))

    def adapted(self, word_counts_df: DataFrame, num_docs: int) -> SubwordModel:
        """Run one expectation-maximisation (EM) step on the `word` and `count` rows from `num_docs` documents.

        The vocabulary is fixed. The old weights act as a prior worth one observation per piece, so none drops to 0.
        """
        piece_counts = word_counts_df.filter("count > 0").mapInArrow(
            partial(_compute_expected_counts, self), "piece bigint, uses double"
        )
        piece_counts = (
            piece_counts.groupBy("piece").agg(F.sum("uses").alias("uses")).toArrow()
        )
        counts = np.exp(self.log_weights) * len(self.log_weights)
        counts[piece_counts["piece"].to_numpy()] += piece_counts["uses"].to_numpy()
        counts[-1] += num_docs
        return replace(self, log_weights=np.log(counts / counts.sum()))


def score_documents(
    docs_df: DataFrame,
    model: SubwordModel,
    held_out: Column | None = None,
    passes: int = 1,
    smoothing: float = 0.1,
    common_bytes: int = 2**23,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Adapt `model` for `passes` EM steps on the rows where `held_out` is not true, then score every row.

    Returns `doc_id`, `held_out`, `n_tokens` (words plus EOS), `n_known` (tokens seen in training), `train_tokens`,
    `base_score` (log10 probability under whole-word counts with additive `smoothing`) and `score` (log10
    probability under the model). Null or empty text is scored as a single EOS token. Duplicate rows are counted
    every time. With no training rows or zero passes, the model's weights are used unchanged.

    The most frequent words, up to `common_bytes` in total, are broadcast and summed map-side. Only the remaining
    words are joined, which avoids hot keys. This split does not affect the results.
    """
    spark = docs_df.sparkSession
    is_held_out = (
        F.lit(False) if held_out is None else F.coalesce(held_out, F.lit(False))
    )
    texts_df = select_keyed_texts(
        docs_df, id_col, text_col, held_out=is_held_out
    ).select("doc.doc_id", "text", "held_out")
    with staging(spark) as stage:
        word_counts_df = texts_df.drop("doc_id").mapInArrow(
            _count_words, "word string, count bigint, uses bigint"
        )
        word_counts_df = word_counts_df.groupBy("word").agg(
            F.sum("count").alias("count"), F.sum("uses").alias("uses")
        )
        # Use a fixed partition count: words are small, but their lattices are expensive to compute.
        vocab_df = stage(word_counts_df).repartition(SHUFFLE_TASKS.get(spark))
        num_docs = texts_df.filter("NOT held_out").count()
        num_words, vocab_size = vocab_df.agg(
            F.zeroifnull(F.sum("count")), F.count_if(F.col("count") > 0)
        ).first()
        for _ in range(passes):
            model = model.adapted(vocab_df, num_docs)
        word_scores_df = vocab_df.mapInArrow(
            partial(_score_words, model, smoothing),
            "word string, uses bigint, known double, log_count double, score double",
        )
        word_scores_df = stage(word_scores_df)
        partial_sums_df = texts_df.mapInArrow(
            partial(
                _sum_frequent_word_scores,
                spark.sparkContext.broadcast(
                    _collect_frequent_words(word_scores_df, common_bytes)
                ),
            ),
            "doc_id bigint, held_out boolean, words bigint, rare array<string>, "
            + ", ".join(f"{name} double" for name in _SCORE_COLUMNS),
        )
        partial_sums_df = stage(
            partial_sums_df.withColumn("row", F.monotonically_increasing_id())
        )
        rare_df = lookup(
            partial_sums_df.select("row", F.explode("rare").alias("word")),
            word_scores_df,
            "word",
        )
        rare_df = rare_df.groupBy("row").agg(
            *(F.sum(name).alias(f"rare_{name}") for name in _SCORE_COLUMNS)
        )
        known, log_count, score = (
            F.col(name) + F.zeroifnull(f"rare_{name}") for name in _SCORE_COLUMNS
        )
        log_total = math.log10(
            num_words + num_docs + smoothing * (vocab_size + bool(num_docs) + 1)
        )
        result_df = partial_sums_df.join(rare_df, "row", "left").select(
            "doc_id",
            "held_out",
            (F.col("words") + 1).alias("n_tokens"),
            (known.cast("bigint") + int(num_docs > 0)).alias("n_known"),
            F.lit(num_words + num_docs).cast("bigint").alias("train_tokens"),
            (
                log_count
                + math.log10(num_docs + smoothing)
                - (F.col("words") + 1) * log_total
            ).alias("base_score"),
            (score + float(model.log_weights[-1]) / math.log(10)).alias("score"),
        )
        return materialize(result_df)


def _collect_frequent_words(word_scores_df: DataFrame, max_bytes: int) -> pa.Table:
    """Collect the most frequent words that fit in `max_bytes`, using a histogram of at most 256 buckets."""
    bucketed_df = word_scores_df.withColumn("band", F.floor(4 * F.log2("uses")))
    sizes = (
        bucketed_df.groupBy("band")
        .agg(F.sum(F.octet_length("word") + _BYTES_PER_ENTRY))
        .collect()
    )
    buckets, sizes = np.array(sorted(sizes, reverse=True), np.int64).reshape(-1, 2).T
    return (
        bucketed_df.filter(
            F.col("band").isin(buckets[np.cumsum(sizes) <= max_bytes].tolist())
        )
        .select("word", *_SCORE_COLUMNS)
        .toArrow()
    )


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of lowercased words and the index of the text each came from."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_nonempty = pc.greater(pc.binary_length(word_lists.flatten()), 0)
    return (
        word_lists.flatten().filter(is_nonempty),
        word_lists.value_parent_indices().filter(is_nonempty).to_numpy(),
    )


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, _TEXT_BYTES):
        words, doc_indices = _split_words(batch["text"])
        encoded = words.dictionary_encode()
        word_ids = encoded.indices.to_numpy()
        is_train = ~batch["held_out"].to_numpy(False)
        counts = np.bincount(
            word_ids[is_train[doc_indices]], minlength=len(encoded.dictionary)
        )
        yield pa.record_batch(
            {"word": encoded.dictionary, "count": counts, "uses": np.bincount(word_ids)}
        )


def _build_lattice(model: SubwordModel, words: pa.Array) -> Lattice:
    return Lattice(model.trie, pc.binary_replace_slice(words, 0, 0, " "))


def _compute_expected_counts(
    model: SubwordModel, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(len(model.log_weights))
    for batch in split_batches(batches, _LATTICE_BYTES, "word"):
        counts += _build_lattice(model, batch["word"]).expected_uses(
            model.log_weights, batch["count"].to_numpy()
        )
    yield pa.record_batch(
        {"piece": np.flatnonzero(counts), "uses": counts[counts != 0]}
    )


def _score_words(
    model: SubwordModel, smoothing: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, _LATTICE_BYTES, "word"):
        counts = batch["count"].to_numpy()
        yield pa.record_batch(
            {
                "word": batch["word"],
                "uses": batch["uses"],
                "known": (counts > 0).astype(float),
                "log_count": np.log10(counts + smoothing),
                "score": _build_lattice(model, batch["word"]).log_likelihoods(
                    model.log_weights
                )
                / math.log(10),
            }
        )


def _sum_frequent_word_scores(
    common: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, _TEXT_BYTES):
        words, doc_indices = _split_words(batch["text"])
        lookup_indices = (
            pc.index_in(words, common.value["word"].combine_chunks())
            .fill_null(-1)
            .to_numpy()
        )
        rare_offsets = sizes_to_offsets(
            np.bincount(doc_indices[lookup_indices < 0], minlength=len(batch))
        )
        scores = {
            name: np.append(common.value[name].to_numpy(), 0.0)[lookup_indices]
            for name in _SCORE_COLUMNS
        }
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "held_out": batch["held_out"],
                "words": np.bincount(doc_indices, minlength=len(batch)),
                "rare": pa.ListArray.from_arrays(
                    rare_offsets, words.filter(lookup_indices < 0)
                ),
                **{
                    name: np.bincount(doc_indices, values, len(batch)).astype(float)
                    for name, values in scores.items()
                },
            }
        )
