"""Detect exact and edited copies of benchmark items in training data using rare n-gram seeds and local alignment."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from channelmill.functions.columns import named_struct
from channelmill.llm.bloom import BloomFilter, bloom_anti_join
from channelmill.llm.documents import (
    DOC_KEY_FIELD,
    to_binary_array,
    sizes_to_offsets,
    doc_key,
    select_keyed_texts,
    split_batches,
)
from channelmill.llm.words import Words
from channelmill.operators.skew import lookup, salted_lookup
from channelmill.workspace import materialize, staging

# Alignment scoring per word: match reward, substitution penalty and insertion/deletion penalty.
MATCH, MISMATCH, GAP = 2, 1, 1

_NUM_HASH_BUCKETS = 2**16
_NGRAM_SCHEMA = "struct<seed bigint, at bigint, bits double, is_anchor boolean>"
_WORD_SPAN_DTYPE = np.dtype([("hash", "<u8"), ("start", "<i4"), ("end", "<i4")])
_ALIGNMENT_SCHEMA = pa.schema(
    {
        "row": pa.int64(),
        "score": pa.int64(),
        "similarity": pa.float64(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)


@dataclass(frozen=True)
class SearchConfig:
    """Thresholds for selecting seed n-grams and accepting alignments as matches.

    An n-gram of `seed_words` words is rare if its surprisal, based on corpus word frequencies, is at least
    `rare_bits`, regardless of how many items contain it. N-gram frequency is unsuitable because the more an item has
    leaked, the more frequent its n-grams become. Each item also keeps its `min_seeds` rarest n-grams, plus the rarest
    n-gram in every span long enough to be a match on its own.

    An alignment is accepted if it reaches both `min_similarity` times the exact-match score and the score of
    `min_words` matching words. A full item match, or the score of `enough_words` matching words, is always accepted.
    """

    seed_words: int = 3
    rare_bits: float = 24.0
    min_seeds: int = 4
    min_similarity: float = 0.4
    min_words: int = 7
    enough_words: int = 13

    def needed_score(self, item_length: int) -> float:
        required_words = max(self.min_similarity * item_length, self.min_words)
        return MATCH * min(required_words, item_length, self.enough_words)


@dataclass(frozen=True)
class SeedFilter:
    """Bloom filter that identifies candidate seeds and their context radii.

    A seed's radius is the number of words needed on each side to align its longest item. Radii (`reaches`) are
    rounded up to powers of two so there are few distinct values, and a very long item only widens its own passages.
    """

    bloom: BloomFilter
    reaches: list[int]

    @classmethod
    def of(cls, seeds: DataFrame) -> SeedFilter:
        """Build a filter from a materialized DataFrame with `seed` and item `length` columns."""
        radius = F.pow(2, F.ceil(F.log2(2 * F.col("length")))).cast("bigint")
        bloom_keys = seeds.select(
            F.explode(F.array("seed", F.col("seed").bitwiseXOR(radius))).alias("code")
        )
        radii = sorted(row[0] for row in seeds.select(radius).distinct().collect())
        return cls(BloomFilter.of(bloom_keys, F.col("code")), radii)

    def passing(self, ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and context radii of the candidate seeds among the `ngrams` hashes."""
        candidates = self.bloom.passing(ngrams)
        radii = np.zeros(len(candidates), np.int64)
        for radius in self.reaches:
            radii[self.bloom.passing(ngrams[candidates] ^ radius)] = radius
        return candidates[radii > 0], radii[radii > 0]


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    search: SearchConfig = SearchConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the best alignment for each matching pair of document (`doc`) and benchmark item (`item_id`, `text`).

    Rows contain `score`, `similarity` (1 for an exact match) and the match's `start` and `end` in code points. Ties
    go to the earliest match. Case and punctuation are ignored. Null texts and items shorter than `seed_words` words
    never match. Duplicate rows in either input produce a single row, and null ids are treated as regular ids.

    Neither table is broadcast. A Bloom filter of at most 32 MB drops text far from any seed before the shuffles. If
    the benchmark exceeds its capacity, more passages reach the join but the result is unchanged. Items with identical
    words are deduplicated for seeding and alignment, then joined back to their ids.
    """
    spark = docs.sparkSession
    texts = select_keyed_texts(docs, id_col, text_col)
    with staging(spark) as stage:
        surprisal = spark.sparkContext.broadcast(_compute_word_surprisal(texts))
        prepared = (
            select_keyed_texts(items, "item_id", "text")
            .distinct()
            .mapInArrow(
                partial(_prepare_items, search, surprisal),
                f"{DOC_KEY_FIELD}, item_words binary, length bigint, seeds array<{_NGRAM_SCHEMA}>",
            )
        )
        prepared = stage(prepared.withColumn("item", F.unhex(F.md5("item_words"))))
        items = stage(prepared.drop("doc").dropDuplicates(["item"]))
        seeds = stage(_select_rare_seeds(items, search))
        passages = texts.mapInArrow(
            partial(_extract_candidate_passages, search, SeedFilter.of(seeds)),
            f"{DOC_KEY_FIELD}, passage_words binary, hits array<struct<seed bigint, place bigint>>",
        )
        passages = stage(
            passages.withColumn("passage", F.monotonically_increasing_id())
        )

        hits = salted_lookup(
            passages.select("passage", F.inline("hits")), seeds, "seed"
        )
        # Seed hits from the same match cluster around one diagonal, so align each diagonal band only once.
        band = F.floor((F.col("place") - F.col("at")) / F.col("length"))
        candidates = stage(
            hits.select("passage", "item", band.alias("band")).distinct()
        )
        candidate_pairs = salted_lookup(candidates, items.drop("seeds"), "item").join(
            passages.drop("hits"), "passage"
        )
        band_bytes = F.col("length") * _WORD_SPAN_DTYPE.itemsize
        window = F.substring(
            "passage_words",
            F.greatest(F.col("band") - 1, F.lit(0)) * band_bytes + 1,
            4 * band_bytes,
        )
        alignments = candidate_pairs.select(
            "doc", "item", "item_words", window.alias("window")
        ).mapInArrow(
            partial(_align_windows, search),
            f"{DOC_KEY_FIELD}, item binary, score bigint, similarity double, start bigint, end bigint",
        )
        alignments = salted_lookup(
            stage(alignments),
            prepared.selectExpr("item", "doc.doc_id AS item_id"),
            "item",
        )
        best_alignment = F.min(
            named_struct(
                lost=-F.col("score"),
                score="score",
                similarity="similarity",
                start="start",
                end="end",
            )
        )
        leaks = alignments.groupBy("doc", "item_id").agg(best_alignment.alias("best"))
        return materialize(leaks.select("doc", "item_id", "best.*").drop("lost"))


def contamination_report(
    docs: DataFrame,
    items: DataFrame,
    search: SearchConfig = SearchConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return `doc_id`, `contaminated`, `n_items`, max `similarity` (0 if none) and per-item `leaks` for each row."""
    leak = F.struct("item_id", "score", "similarity", "start", "end")
    leaks_by_doc = (
        find_leaks(docs, items, search, id_col, text_col)
        .groupBy("doc")
        .agg(
            F.max("similarity").alias("similarity"),
            F.sort_array(F.collect_list(leak)).alias("leaks"),
        )
    )
    leaks = F.coalesce("leaks", F.array())
    return lookup(
        select_keyed_texts(docs, id_col, text_col).select("doc"),
        leaks_by_doc,
        "doc",
        "left",
    ).select(
        "doc.doc_id",
        (F.size(leaks) > 0).alias("contaminated"),
        F.size(leaks).cast("bigint").alias("n_items"),
        F.coalesce("similarity", F.lit(0.0)).alias("similarity"),
        leaks.alias("leaks"),
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    search: SearchConfig = SearchConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the rows of `docs` for which `find_leaks` reports no match."""
    contaminated_keys = materialize(
        find_leaks(docs, items, search, id_col, text_col).select("doc").distinct()
    )
    return bloom_anti_join(
        docs, doc_key(docs[id_col], docs[text_col]), contaminated_keys
    )


def smith_waterman(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the best local alignment score and its earliest exclusive end offsets in `item` and `passage`."""
    gap_costs = GAP * np.arange(len(passage) + 1)
    scores, best = np.zeros_like(gap_costs), (0, 0, 0)
    for item_end, word in enumerate(item, 1):
        scores[1:] = np.maximum(
            np.maximum(
                scores[:-1] + np.where(passage == word, MATCH, -MISMATCH),
                scores[1:] - GAP,
            ),
            0,
        )
        # The gap penalty is linear, so a single cumulative maximum handles all horizontal gaps.
        scores = np.maximum.accumulate(scores + gap_costs) - gap_costs
        passage_end = int(scores.argmax())
        if scores[passage_end] > best[0]:
            best = (int(scores[passage_end]), item_end, passage_end)
    return best


def _compute_word_surprisal(texts: DataFrame) -> np.ndarray:
    """Return the surprisal in bits for a fixed number of word hash buckets, using corpus-wide counts."""
    partial_counts = texts.select("text").mapInArrow(
        _count_words_per_bucket, "slot bigint, words bigint"
    )
    totals = partial_counts.groupBy("slot").agg(F.sum("words").alias("words")).toArrow()
    counts = np.ones(_NUM_HASH_BUCKETS)
    counts[totals["slot"].to_numpy()] += totals["words"].to_numpy()
    return np.log2(counts.sum() / counts)


def _hash_buckets(words: Words) -> np.ndarray:
    return words.hashes.view(np.int64) & (_NUM_HASH_BUCKETS - 1)


def _count_words_per_bucket(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(_NUM_HASH_BUCKETS, np.int64)
    for batch in split_batches(batches):
        counts += np.bincount(
            _hash_buckets(Words.of(batch["text"].to_pylist())),
            minlength=_NUM_HASH_BUCKETS,
        )
    yield pa.record_batch({"slot": np.flatnonzero(counts), "words": counts[counts > 0]})


def _find_anchors(
    search: SearchConfig,
    lengths: np.ndarray,
    item_indices: np.ndarray,
    item_positions: np.ndarray,
    bits: np.ndarray,
) -> np.ndarray:
    """Return a mask marking the rarest n-gram in every item span long enough to be a match on its own."""
    span_lengths = np.ceil(
        [search.needed_score(length) / MATCH for length in lengths]
    ).astype(np.int64)
    span_lengths = np.maximum(span_lengths[item_indices], search.seed_words)
    is_anchor = np.zeros(len(bits), bool)
    for span_length in np.unique(span_lengths):
        span_starts = np.flatnonzero(
            (span_lengths == span_length)
            & (item_positions + span_length <= lengths[item_indices])
        )
        is_anchor[
            span_starts
            + sliding_window_view(bits, span_length - search.seed_words + 1)[
                span_starts
            ].argmax(axis=1)
        ] = True
    return is_anchor


def _prepare_items(
    search: SearchConfig, surprise: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        words = Words.of(batch["text"].to_pylist())
        offsets, (positions, ngrams) = words.bounds(), words.ngrams(search.seed_words)
        word_bits = surprise.value[_hash_buckets(words)]
        bits = sum(word_bits[positions + i] for i in range(search.seed_words))
        item_indices = words.owners()[positions]
        item_positions = positions - offsets[item_indices]
        seeds = pa.StructArray.from_arrays(
            [
                ngrams.view(np.int64),
                item_positions,
                bits,
                _find_anchors(
                    search, np.diff(offsets), item_indices, item_positions, bits
                ),
            ],
            ["seed", "at", "bits", "is_anchor"],
        )
        yield pa.record_batch(
            {
                "doc": batch["doc"],
                "item_words": to_binary_array(words.hashes, offsets),
                "length": np.diff(offsets),
                "seeds": pa.ListArray.from_arrays(
                    np.searchsorted(positions, offsets), seeds
                ),
            }
        )


def _select_rare_seeds(items: DataFrame, search: SearchConfig) -> DataFrame:
    ngrams = items.select("item", "length", F.inline("seeds"))
    # If an n-gram repeats within an item, use only its first occurrence as a seed.
    ngrams = ngrams.groupBy("item", "length", "seed").agg(
        F.min("at").alias("at"),
        F.min("bits").alias("bits"),
        F.bool_or("is_anchor").alias("is_anchor"),
    )
    rarity_rank = F.row_number().over(
        Window.partitionBy("item").orderBy(F.desc("bits"), "at")
    )
    is_rare = (F.col("bits") >= search.rare_bits) | F.col("is_anchor")
    seeds = ngrams.withColumn("rarity", rarity_rank).filter(
        is_rare | (F.col("rarity") <= search.min_seeds)
    )
    return seeds.select("seed", "item", "at", "length")


def _extract_candidate_passages(
    search: SearchConfig, seeds: SeedFilter, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield non-overlapping passages covering the context radius of each candidate seed."""
    for batch in split_batches(batches):
        words = Words.of(batch["text"].to_pylist())
        positions, ngrams = words.ngrams(search.seed_words)
        hit_indices, radii = seeds.passing(ngrams)
        if not len(hit_indices):
            continue
        positions = positions[hit_indices]
        doc_indices = words.owners()
        doc_offsets = words.bounds()
        context_starts = np.minimum.accumulate(
            np.maximum(positions - radii, doc_offsets[doc_indices[positions]])[::-1]
        )[::-1]
        context_ends = np.maximum.accumulate(
            np.minimum(positions + radii, doc_offsets[doc_indices[positions] + 1])
        )
        is_new_passage = (context_starts[1:] > context_ends[:-1]) | (
            np.diff(doc_indices[positions]) > 0
        )
        hit_offsets = np.flatnonzero(np.concatenate([[True], is_new_passage, [True]]))
        row_indices = doc_indices[positions[hit_offsets[:-1]]]
        passage_starts = context_starts[hit_offsets[:-1]]
        passage_lengths = context_ends[hit_offsets[1:] - 1] - passage_starts
        passage_offsets = sizes_to_offsets(passage_lengths)
        word_indices = np.arange(passage_offsets[-1]) + np.repeat(
            passage_starts - passage_offsets[:-1], passage_lengths
        )
        text_starts = words.text_starts[doc_indices[word_indices]]
        word_spans = np.rec.fromarrays(
            [
                words.hashes[word_indices],
                words.starts[word_indices] - text_starts,
                words.ends[word_indices] - text_starts,
            ],
            _WORD_SPAN_DTYPE,
        )
        hits = pa.StructArray.from_arrays(
            [
                ngrams[hit_indices].view(np.int64),
                positions - np.repeat(passage_starts, np.diff(hit_offsets)),
            ],
            ["seed", "place"],
        )
        yield pa.record_batch(
            {
                "doc": batch["doc"].take(row_indices),
                "passage_words": to_binary_array(word_spans, passage_offsets),
                "hits": pa.ListArray.from_arrays(hit_offsets, hits),
            }
        )


def _align_windows(
    search: SearchConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, column="window"):
        alignments = []
        for row_index, (item, window) in enumerate(
            zip(batch["item_words"].to_pylist(), batch["window"].to_pylist())
        ):
            item = np.frombuffer(item, "<u8")
            window = np.frombuffer(window, _WORD_SPAN_DTYPE)
            passage = window["hash"]
            min_score = search.needed_score(len(item))
            # Skip windows that contain too few of the item's words to reach the minimum score.
            if (
                MATCH * sum(map(set(passage.tolist()).__contains__, item.tolist()))
                < min_score
            ):
                continue
            score, item_end, passage_end = smith_waterman(item, passage)
            if score >= min_score:
                _, _, match_length = smith_waterman(
                    item[:item_end][::-1], passage[:passage_end][::-1]
                )
                span = int(window["start"][passage_end - match_length]), int(
                    window["end"][passage_end - 1]
                )
                alignments.append(
                    (row_index, score, score / (MATCH * len(item)), *span)
                )
        row_indices, *alignment_cols = pa.array(
            alignments, pa.struct(_ALIGNMENT_SCHEMA)
        ).flatten()
        yield pa.record_batch(
            [
                batch["doc"].take(row_indices),
                batch["item"].take(row_indices),
                *alignment_cols,
            ],
            ["doc", "item", *_ALIGNMENT_SCHEMA.names[1:]],
        )
