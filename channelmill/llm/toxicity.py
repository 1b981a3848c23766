"""Score text toxicity by comparing compressed sizes under a toxic and a non-toxic zstandard dictionary.

Each text is split into word windows, and each window is compressed with both dictionaries. A window is flagged if
its size under the toxic dictionary is small, and a minimum number of bytes below its size under the non-toxic one.
Both thresholds, and the logistic model that maps flagged windows to a probability, are calibrated on held-out texts.
"""

from __future__ import annotations

import random
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from channelmill.functions.columns import named_struct
from channelmill.llm.bloom import BloomFilter
from channelmill.llm.documents import select_keyed_texts, split_batches, text_or_empty
from channelmill.llm.logistic import fit_logistic, sigmoid
from channelmill.llm.words import Words
from channelmill.settings import SHUFFLE_TASKS
from channelmill.workspace import staging, run_in_parallel

DEFAULT_TOXICITY_THRESHOLD = 0.3

_NUM_FOLDS = 3
# Calibration grid, strictest first: (min bytes saved by the toxic dictionary, max compressed bytes per word).
_CANDIDATE_THRESHOLDS = [
    *product(range(6, 0, -1), [*range(2, 10), np.inf]),
    (0, 2),
    (0, 3),
]
_NUM_SELECTED_THRESHOLDS = 3
_PASSAGE_WINDOWS = 200
# Log odds beyond this magnitude are treated as certain and clipped.
_HIGH_CONFIDENCE_ODDS = 10
# A window is a toxicity marker if its toxic to non-toxic frequency ratio and its G statistic pass these cutoffs.
_MARKER_RATIO, _MARKER_EVIDENCE = 8, 14
_MAX_DICTIONARY_WINDOWS = 50_000
_MAX_WINDOW_CHARS = 200
_MAX_CACHED_WINDOWS = 2**19
# zstandard stores very short inputs uncompressed. Compressible padding forces it to encode the window too.
_WINDOW_PADDING = b" " + bytes(32)


@dataclass(frozen=True)
class CompressionDictionaries:
    toxic: bytes
    ordinary: bytes
    window_words: int


@dataclass(frozen=True)
class ToxicityModel:
    """Compression dictionaries and calibrated thresholds. Each threshold has `weights` that update the log odds."""

    dictionaries: CompressionDictionaries
    thresholds: list[tuple[int, float]]
    weights: list[list[float]]

    def score(self, text: Column) -> Column:
        """Return the probability that a text is toxic, using all its windows. Null or wordless texts score 0."""

        def score_batches(text_arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
            scorer = _CompressionScorer(self.dictionaries)
            for batch in split_batches(
                pa.record_batch({"text": texts}) for texts in text_arrays
            ):
                sizes, distinct_counts, peak_counts = scorer.features(
                    batch["text"].to_pylist(), self.thresholds
                )
                log_odds = np.full(len(batch), -float(_HIGH_CONFIDENCE_ODDS))
                for weights, distinct_count, peak_count in zip(
                    self.weights, distinct_counts, peak_counts
                ):
                    log_odds = _linear_predictor(
                        weights,
                        log_odds.clip(-_HIGH_CONFIDENCE_ODDS, _HIGH_CONFIDENCE_ODDS),
                        sizes,
                        distinct_count,
                        peak_count,
                    )
                yield pa.array(np.where(sizes > 0, sigmoid(log_odds), 0.0))

        return F.arrow_udf(score_batches, "double")(text_or_empty(text))


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    docs_per_class: int = 4_000,
    window_words: int = 1,
    dictionary_bytes: int = 2**18,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> ToxicityModel:
    """Train the dictionaries on at most `docs_per_class` ids of each class, and calibrate on all labelled rows.

    `labels` has the columns `doc_id` and `toxic`, and the sample is chosen by a hash of the id.
    Null labels and ids are ignored, an id with conflicting labels is toxic, and identical texts are deduplicated.
    If either class has no examples, the model scores every text close to 0.

    Most words in a toxic text are harmless, so the toxic dictionary is trained only on marker windows, and the
    non-toxic one on the rest. Longer windows can capture phrases, but dilute the signal of a single toxic word.
    """
    spark = docs.sparkSession
    with staging(spark) as stage:
        labels = labels.select(
            F.col("doc_id").cast("bigint"), F.col("toxic").cast("boolean")
        ).dropna()
        labels = stage(labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
        toxic_sample, non_toxic_sample = (
            labels.filter(F.col("toxic") == label)
            .orderBy(F.xxhash64("doc_id"))
            .limit(docs_per_class)
            for label in (True, False)
        )
        texts = select_keyed_texts(docs, id_col, text_col).selectExpr(
            "doc.*", "text", f"pmod(doc.text_hash, {_NUM_FOLDS}) fold"
        )
        examples = texts.join(
            F.broadcast(toxic_sample.union(non_toxic_sample)), "doc_id"
        ).groupBy("text", "fold")
        examples = examples.agg(F.max("toxic").alias("toxic")).repartition(
            SHUFFLE_TASKS.get(spark)
        )
        counts = stage(_count_window_contexts(examples, window_words))
        # Train one dictionary pair per held-out fold, plus a final pair on all folds.
        train = partial(_train_dictionaries, counts, window_words, dictionary_bytes)
        *fold_dictionaries, dictionaries = run_in_parallel(
            spark, *(partial(train, fold) for fold in range(_NUM_FOLDS + 1))
        )
        features_df = texts.withColumn("id_hash", F.xxhash64("doc_id")).mapInArrow(
            partial(
                _extract_example_features,
                fold_dictionaries,
                BloomFilter.of(labels, F.xxhash64("doc_id")),
            ),
            "doc_id bigint, text_hash bigint, size int, varieties array<int>, crowds array<int>",
        )
        by_text = features_df.join(labels, "doc_id").groupBy(*features_df.columns[1:])
        return _calibrate(
            dictionaries, stage(by_text.agg(F.max("toxic").alias("toxic")))
        )


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = DEFAULT_TOXICITY_THRESHOLD,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's `doc_id`, `score` and `predicted` (1 if score >= `threshold`, else 0), without a shuffle."""
    scored = docs.select(
        docs[id_col].cast("bigint").alias("doc_id"),
        model.score(docs[text_col]).alias("score"),
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = DEFAULT_TOXICITY_THRESHOLD,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows of `docs` that score below `threshold`."""
    return docs.filter(model.score(docs[text_col]) < threshold)


class _CompressionScorer:
    """Compresses windows with both dictionaries and keeps a bounded cache of the compressed lengths."""

    def __init__(self, dictionaries: CompressionDictionaries):
        self._window_words = dictionaries.window_words
        self._compressors = [
            _build_compressor(dictionaries.toxic),
            _build_compressor(dictionaries.ordinary),
        ]
        self._forget()

    def features(
        self, texts: list[str], thresholds: list[tuple[int, float]]
    ) -> tuple[np.ndarray, ...]:
        """Count each text's windows and, per threshold, its distinct flagged windows and peak flags in a passage.

        Counts are log-scaled and rounded to integers, so their histogram stays bounded for any number of texts.
        """
        words = Words.of(texts)
        positions, hashes = words.ngrams(self._window_words)
        text_ids = words.owners()[positions]
        encoded = pa.array(hashes).dictionary_encode()
        codes = encoded.indices.to_numpy()
        sample_positions = np.zeros(len(encoded.dictionary), np.int64)
        sample_positions[codes] = positions
        toxic_lengths, non_toxic_lengths = self._lengths(
            words, encoded.dictionary.to_numpy(), sample_positions
        ).T
        candidates = np.flatnonzero((non_toxic_lengths >= toxic_lengths)[codes])
        gains = (non_toxic_lengths - toxic_lengths)[codes[candidates]]
        lengths = toxic_lengths[codes[candidates]]
        counts = np.zeros((2, len(thresholds), len(texts)), np.int64)
        for distinct_count, peak_count, (min_gain, max_bytes) in zip(
            *counts, thresholds
        ):
            flagged = candidates[
                (gains >= min_gain) & (lengths <= max_bytes * self._window_words)
            ]
            flagged_text_ids = text_ids[flagged]
            np.add.at(
                distinct_count,
                np.unique((flagged_text_ids << 32) + codes[flagged]) >> 32,
                1,
            )
            offsets = flagged + flagged_text_ids * _PASSAGE_WINDOWS
            np.maximum.at(
                peak_count,
                flagged_text_ids,
                np.searchsorted(offsets, offsets + _PASSAGE_WINDOWS)
                - np.arange(len(offsets)),
            )
        sizes = (
            np.log1p(np.bincount(text_ids, minlength=len(texts)))
            .round()
            .astype(np.int32)
        )
        return sizes, *(2 * np.log2(1 + counts)).round().astype(np.int32)

    def _lengths(
        self, words: Words, hashes: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        if len(self._hashes) > _MAX_CACHED_WINDOWS:
            self._forget()
        order = np.argsort(hashes)
        hashes, positions = hashes[order], positions[order]
        slots = np.searchsorted(self._hashes, hashes)
        is_uncached = slots == np.searchsorted(self._hashes, hashes, "right")
        padded = [
            b" " + text.encode() + _WINDOW_PADDING
            for text in _get_window_texts(
                words, positions[is_uncached], self._window_words
            )
        ]
        new_lengths = [
            np.fromiter(map(len, map(compressor.compress, padded)), np.int32)
            - len(compressor.compress(_WINDOW_PADDING))
            for compressor in self._compressors
        ]
        self._hashes = np.insert(self._hashes, slots[is_uncached], hashes[is_uncached])
        self._known = np.insert(
            self._known, slots[is_uncached], np.stack(new_lengths, axis=1), axis=0
        )
        lengths = np.zeros((len(hashes), 2), np.int32)
        lengths[order] = self._known[np.searchsorted(self._hashes, hashes)]
        return lengths

    def _forget(self) -> None:
        self._hashes, self._known = np.zeros(0, np.uint64), np.zeros((0, 2), np.int32)


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    # Pad the dictionary: zstandard skips its first bytes, and ignores a very short one entirely.
    dictionary = zstandard.ZstdCompressionDict(
        b"\n" * 16 + content, zstandard.DICT_TYPE_RAWCONTENT
    )
    parameters = zstandard.ZstdCompressionParameters.from_level(
        9, source_size=100, dict_size=len(dictionary), min_match=5
    )
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def _get_window_texts(
    words: Words, positions: np.ndarray, window_words: int
) -> list[str]:
    return list(
        map(
            " ".join,
            zip(*(words.spelled(positions + offset) for offset in range(window_words))),
        )
    )


def _list_windows(
    window_words: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        words = Words.of(batch["text"].to_pylist())
        positions, _ = words.ngrams(window_words)
        text_ids, hashes = np.append(words.owners(), -1), np.append(
            words.hashes.astype(np.int32), np.int32(0)
        )
        neighbours = {"before": positions - 1, "after": positions + window_words}
        yield pa.record_batch(
            {
                "window": pa.array(
                    _get_window_texts(words, positions, window_words), pa.string()
                ),
                "toxic": batch["toxic"].take(text_ids[positions]),
                "fold": batch["fold"].take(text_ids[positions]),
                **{
                    side: hashes[idx] * (text_ids[idx] == text_ids[positions])
                    for side, idx in neighbours.items()
                },
            }
        )


def _count_window_contexts(examples: DataFrame, window_words: int) -> DataFrame:
    """Count each window's distinct contexts per class, excluding each `left_out` fold in turn.

    Counting contexts instead of occurrences stops near-duplicates of a toxic text from making all its words markers.
    """
    occurrences = examples.mapInArrow(
        partial(_list_windows, window_words),
        "window string, toxic boolean, fold bigint, before int, after int",
    )
    neighbours = occurrences.filter(F.length("window") <= _MAX_WINDOW_CHARS).select(
        "window",
        "toxic",
        "fold",
        F.posexplode(F.array("before", "after")).alias("side", "neighbour"),
    )
    contexts = neighbours.groupBy("window", "toxic", "side", "neighbour").agg(
        F.expr("bit_or(shiftleft(1, CAST(fold AS int))) AS folds")
    )

    def count_contexts(left_out: int, is_toxic: bool) -> Column:
        is_included = (F.col("folds") != 1 << left_out) & (F.col("toxic") == is_toxic)
        return F.least(
            *(F.count_if(is_included & (F.col("side") == side)) for side in (0, 1))
        )

    counts = [
        named_struct(
            left_out=F.lit(n),
            toxic=count_contexts(n, True),
            ordinary=count_contexts(n, False),
        )
        for n in range(_NUM_FOLDS + 1)
    ]
    return (
        contexts.groupBy("window")
        .agg(F.array(*counts).alias("counts"))
        .select("window", F.inline("counts"))
    )


def _train_dictionaries(
    counts: DataFrame, window_words: int, size: int, left_out: int
) -> CompressionDictionaries:
    counts = counts.filter(F.col("left_out") == left_out)
    totals = (
        counts.agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"))
        .first()
        .asDict()
    )
    if not all(totals.values()):
        return CompressionDictionaries(b"", b"", window_words)
    rates = {name: F.col(name) / total for name, total in totals.items()}
    pooled_rate = (F.col("toxic") + F.col("ordinary")) / sum(totals.values())
    g_statistic = 2 * sum(
        F.col(name) * F.zeroifnull(F.log(F.try_divide(rates[name], pooled_rate)))
        for name in totals
    )
    is_marker = (rates["toxic"] > _MARKER_RATIO * rates["ordinary"]) & (
        g_statistic >= _MARKER_EVIDENCE
    )

    def build_dictionary(name: str, condition: Column) -> bytes:
        by_frequency = counts.filter(condition & (F.col(name) > 0)).orderBy(
            F.desc(name), "window"
        )
        windows = by_frequency.limit(_MAX_DICTIONARY_WINDOWS).toArrow()
        return _train_dictionary(
            dict(zip(windows["window"].to_pylist(), windows[name].to_pylist())), size
        )

    return CompressionDictionaries(
        build_dictionary("toxic", is_marker),
        build_dictionary("ordinary", ~is_marker),
        window_words,
    )


def _train_dictionary(window_counts: Mapping[str, int], size: int) -> bytes:
    """Train a dictionary of up to `size` bytes from windows in descending frequency. Use them all if they fit."""
    content = f" {' '.join(reversed(window_counts))} ".encode()
    if len(content) <= size:
        return content
    weighted = [
        window for window, count in window_counts.items() for _ in range(min(count, 20))
    ]
    random.Random(0).shuffle(weighted)
    samples = [
        f" {' '.join(weighted[start : start + 8])} ".encode()
        for start in range(0, len(weighted), 8)
    ]
    return zstandard.train_dictionary(size, samples, k=64, d=6).as_bytes()


def _extract_example_features(
    held_back: list[CompressionDictionaries],
    labelled: BloomFilter,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield out-of-fold features for the texts that may have a label, according to the Bloom filter."""
    scorers = [_CompressionScorer(dictionaries) for dictionaries in held_back]
    for batch in split_batches(
        raw.take(labelled.passing(raw["id_hash"].to_numpy().view(np.uint64)))
        for raw in batches
    ):
        for fold, scorer in enumerate(scorers):
            examples = batch.filter(batch["fold"].to_numpy() == fold)
            sizes, *threshold_features = scorer.features(
                examples["text"].to_pylist(), _CANDIDATE_THRESHOLDS
            )
            feature_arrays = [
                pa.array(list(feature.T), pa.list_(pa.int32()))
                for feature in threshold_features
            ]
            columns = [
                examples["doc_id"],
                examples["text_hash"],
                sizes,
                *feature_arrays,
            ]
            yield pa.record_batch(
                columns, ["doc_id", "text_hash", "size", "varieties", "crowds"]
            )


def _linear_predictor(
    weights: list[float], *features: np.ndarray | Column
) -> np.ndarray | Column:
    return (
        sum(feature * weight for feature, weight in zip(features, weights[1:]))
        + weights[0]
    )


def _calibrate(
    dictionaries: CompressionDictionaries, features_df: DataFrame
) -> ToxicityModel:
    """Choose thresholds by greedy forward selection on logistic loss. Only histograms are collected to the driver."""
    log_odds = F.lit(-_HIGH_CONFIDENCE_ODDS)
    thresholds = []
    all_weights = []
    for _ in range(_NUM_SELECTED_THRESHOLDS):
        threshold_features = F.posexplode(F.arrays_zip("varieties", "crowds")).alias(
            "threshold", "suspects"
        )
        bins = features_df.select(
            F.round(log_odds).cast("int").alias("odds"),
            "size",
            "toxic",
            threshold_features,
        )
        bins = bins.groupBy(
            "threshold", "odds", "size", "suspects.varieties", "suspects.crowds"
        )
        threshold_ids, *features, counts, toxic_rates = bins.agg(
            F.count("*"), F.avg(F.col("toxic").cast("int"))
        ).toArrow()
        threshold_ids, counts, toxic_rates = map(
            np.array, (threshold_ids, counts, toxic_rates)
        )
        if not 0 < counts @ toxic_rates < counts.sum():
            break
        features = np.column_stack([np.ones(len(counts)), *features])
        threshold_masks = (
            threshold_ids == threshold_id
            for threshold_id in range(len(_CANDIDATE_THRESHOLDS))
        )
        fits = [
            fit_logistic(features[mask], toxic_rates[mask], counts[mask], ridge=0.1)
            for mask in threshold_masks
        ]
        best = int(np.argmin([round(loss, 2) for _, loss in fits]))
        thresholds.append(_CANDIDATE_THRESHOLDS[best])
        all_weights.append(fits[best][0].tolist())
        log_odds = _linear_predictor(
            all_weights[-1],
            log_odds,
            F.col("size"),
            F.col("varieties")[best],
            F.col("crowds")[best],
        )
        log_odds = F.least(
            F.greatest(log_odds, F.lit(-_HIGH_CONFIDENCE_ODDS)),
            F.lit(_HIGH_CONFIDENCE_ODDS),
        )
    return ToxicityModel(dictionaries, thresholds, all_weights)
