"""Deduplicate lines, paragraphs and long passages across a corpus by hash, keeping the first occurrence."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from channelmill.functions.columns import named_struct
from channelmill.llm.bloom import BloomFilter
from channelmill.llm.documents import (
    DOC_KEY_FIELD,
    sizes_to_offsets,
    select_keyed_texts,
    split_batches,
)
from channelmill.llm.words import Words
from channelmill.operators.skew import lookup, salted_lookup
from channelmill.workspace import scratch_path, staging

_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
_DEDUPED_SCHEMA = (
    f"{DOC_KEY_FIELD}, text string, removed array<struct<start bigint, end bigint>>"
)
# One boundary of a run, with the hashes of its context words truncated to 32 bits, nearest first.
_BOUNDARY_SCHEMA = (
    "digest_high bigint, digest_low bigint, is_after boolean, neighbours array<int>"
)


@dataclass(frozen=True)
class Units:
    """Configuration of the text units to deduplicate. Units are compared by words, ignoring case and punctuation.

    A unit is a line that contains words or, if `paragraphs` is set, a sequence of such lines. Units shorter than
    `min_words` words can repeat by chance, so they are deduplicated only if they occur at least `frequent_from`
    times in the corpus.

    To catch passages pasted into the middle of a line, runs of `run_words` words are also units. Their start
    positions are selected by winnowing (Schleimer et al., 2003), which guarantees that any two copies of a passage
    of `passage_words` words share a run. Set `passage_words=None` to disable runs.
    """

    paragraphs: bool = False
    min_words: int = 6
    passage_words: int | None = 50
    run_words: int = 35
    frequent_from: int = 10

    def __post_init__(self) -> None:
        if (
            self.min_words < 1
            or self.run_words < 3
            or (self.passage_words or self.run_words) < self.run_words
        ):
            raise ValueError(
                "Units need min_words >= 1 and 3 <= run_words <= passage_words."
            )

    @property
    def margin(self) -> int:
        """The maximum number of words in a duplicate passage before its first shared run or after its last."""
        return (self.passage_words or self.run_words) - self.run_words


@dataclass(frozen=True)
class _Occurrences:
    """The units of a batch in reading order: text index (`owners`), index within the text (`numbers`), span and digest.

    `starts` and `ends` are code point offsets into the text. `firsts`, `stops` and `floors` are indices into the
    batch's `words`. A unit must not be extended to start before its entry in `floors`.
    """

    words: Words
    owners: np.ndarray
    numbers: np.ndarray
    is_run: np.ndarray
    firsts: np.ndarray
    stops: np.ndarray
    floors: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    digests: np.ndarray

    def among(self, entries: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """Decode `_select_first_occurrences` entries into two masks: kept units, and those flagged as having duplicates."""
        flags = np.zeros((2, len(self.owners)), bool)
        text_idx = entries.value_parent_indices().to_numpy()
        unit_idx, has_duplicates = np.divmod(entries.flatten().to_numpy(), 2)
        flags[:, np.searchsorted(self.owners, text_idx) + unit_idx] = [
            np.ones_like(has_duplicates),
            has_duplicates,
        ]
        return flags[0], flags[1]

    def sides(self, mask: np.ndarray, margin: int) -> _RunBoundaries:
        """Return the start and end boundaries of the runs selected by `mask`."""
        runs = np.flatnonzero(mask & self.is_run)
        steps = np.arange(margin + 1)
        firsts = np.maximum(self.firsts[runs, None] - steps, self.floors[runs, None])
        stops = np.minimum(
            self.stops[runs, None] + steps,
            self.words.bounds()[self.owners[runs, None] + 1],
        )
        positions = np.hstack([firsts, stops]).reshape(-1, margin + 1)
        return _RunBoundaries(
            np.repeat(runs, 2), np.tile([False, True], len(runs)), positions
        )


class _RunBoundaries(NamedTuple):
    """Run boundaries. Each row of `borders` holds a run's start or stop word index, extended by 0, 1, 2... words."""

    runs: np.ndarray
    is_after: np.ndarray
    borders: np.ndarray


def deduplicate_substrings(
    docs: DataFrame,
    units: Units = Units(),
    rank: Column | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the first occurrence of every unit in the corpus and remove later occurrences from their texts.

    Occurrences are ordered by `rank` (any sortable expression over `docs`), then by id, then by position in the
    text. Null ranks and ids sort last, and the text hash breaks ties between rows that share an id. Rows with the
    same id and text count as one document, not as duplicates. A removed run is extended while its context words
    match those of the first occurrence, so a passage shared with that text is removed in full. Up to `Units.margin`
    further words, shared only with other duplicates, may remain. Infrequent short lines are also kept (see `Units`).
    A null text is treated as empty and has no units.

    Returns one row per input row with `doc_id`, the remaining `text`, `has_repeats`, `removed_chars`,
    `longest_removed` (the length of the longest span) and `removed` (the removed spans, as end-exclusive code point
    offsets into the original text).

    The first occurrence of each digest is found by aggregation, and only first occurrences are joined back to their
    documents, where the units are recomputed. A line that appears in a third of the corpus therefore shuffles only
    one row per task. Only runs at the boundaries of a removed span are joined to their first occurrences, and only
    short lines are joined to their counts. Both joins are salted.
    """
    spark = docs.sparkSession
    texts = select_keyed_texts(
        docs, id_col, text_col, rank=F.lit(0) if rank is None else rank
    )
    path = scratch_path(spark, "marked")
    with staging(spark) as stage:
        incidental = _find_incidental_duplicates(
            stage(_extract_occurrences(texts, units, only_short=True).drop("rank")),
            units,
        )
        marked = lookup(
            texts.drop("rank"),
            _select_first_occurrences(texts, units, rank is not None, incidental),
            "doc",
            "left",
        ).mapInArrow(
            partial(_mark_duplicates, units),
            f"{_DEDUPED_SCHEMA}, copied array<struct<{_BOUNDARY_SCHEMA}>>, edges array<struct<{_BOUNDARY_SCHEMA}, places array<int>>>",
        )
        marked.write.parquet(path, compression="zstd")
    marked = spark.read.schema(marked.schema).parquet(path)
    is_extendable = F.size("edges.digest_low") > 0
    pending = lookup(
        marked.filter(is_extendable), _extend_removal_spans(marked), "doc", "left"
    )
    pending = pending.select(
        "doc",
        "text",
        F.concat("removed", F.coalesce("wider", F.array())).alias("removed"),
    )
    cleaned = (
        marked.filter(~is_extendable)
        .select(*pending.columns)
        .union(pending.mapInArrow(_apply_removals, _DEDUPED_SCHEMA))
    )
    lengths = F.transform("removed", lambda span: span["end"] - span["start"])
    return cleaned.select(
        "doc.doc_id",
        "text",
        (F.size("removed") > 0).alias("has_repeats"),
        F.aggregate(
            lengths, F.lit(0).cast("bigint"), lambda total, length: total + length
        ).alias("removed_chars"),
        F.zeroifnull(F.array_max(lengths)).alias("longest_removed"),
        "removed",
    )


def _extract_occurrences(
    texts: DataFrame, units: Units, only_short: bool = False
) -> DataFrame:
    rank_type = texts.schema["rank"].dataType.simpleString()
    return texts.mapInArrow(
        partial(_list_units, units, only_short),
        f"{DOC_KEY_FIELD}, rank {rank_type}, number int, digest_high bigint, digest_low bigint",
    )


def _find_incidental_duplicates(short_units: DataFrame, units: Units) -> DataFrame:
    """Return the occurrences of short units that repeat below the frequency threshold. Duplicate rows count once."""
    digest_cols = ["digest_high", "digest_low"]
    counts = short_units.distinct().groupBy(*digest_cols).count()
    return salted_lookup(
        short_units,
        counts.filter(F.col("count").between(2, units.frequent_from - 1)),
        digest_cols,
    )


def _select_first_occurrences(
    texts: DataFrame, units: Units, is_ranked: bool, incidental: DataFrame
) -> DataFrame:
    """Return the `kept` units of each `doc`, encoded as 2 * unit index, plus 1 for the first of several occurrences."""
    occurrences = _extract_occurrences(texts, units)
    rank_fields = {"unranked": F.isnull("rank"), "rank": "rank"} if is_ranked else {}
    sort_key = named_struct(
        **rank_fields,
        no_id=F.isnull("doc.doc_id"),
        doc_id="doc.doc_id",
        text_hash="doc.text_hash",
        n="number",
    )
    has_duplicates = (F.count("*") > 1).cast("int").alias("has_copies")
    first_occurrences = occurrences.groupBy("digest_high", "digest_low").agg(
        F.min(sort_key).alias("first"), has_duplicates
    )
    entries = first_occurrences.selectExpr(
        "first.doc_id", "first.text_hash", "2 * first.n + has_copies AS entry"
    )
    entries = entries.union(
        incidental.selectExpr("doc.doc_id", "doc.text_hash", "2 * number")
    )
    entries_by_doc = entries.groupBy("doc_id", "text_hash").agg(
        F.collect_list("entry").alias("kept")
    )
    return entries_by_doc.select(F.struct("doc_id", "text_hash").alias("doc"), "kept")


def _extend_removal_spans(marked: DataFrame) -> DataFrame:
    """Return extra spans to remove (`wider`) per `doc`, where a removed run's context matches its first occurrence's."""
    join_key = F.struct("digest_high", "digest_low", "is_after").alias("side")
    boundaries = marked.select("doc", F.inline("edges"))
    originals = marked.select(F.inline("copied"))
    might_match = BloomFilter.of(boundaries, F.xxhash64(join_key)).passes(
        F.xxhash64(join_key)
    )
    originals = (
        originals.filter(might_match)
        .select(join_key, F.col("neighbours").alias("original"))
        .distinct()
    )
    joined = salted_lookup(
        boundaries.select("doc", join_key, "neighbours", "places"),
        originals,
        "side",
        spread_by=["doc"],
    )
    matches = F.zip_with(
        "neighbours", "original", lambda left, right: left.eqNullSafe(right)
    )
    base_offset = F.col("places")[0]
    extended_offset = F.col("places")[
        F.array_position(F.array_append(matches, False), False) - 1
    ]
    span = named_struct(
        start=F.least(base_offset, extended_offset),
        end=F.greatest(base_offset, extended_offset),
    )
    return (
        joined.filter(base_offset != extended_offset)
        .groupBy("doc")
        .agg(F.collect_set(span).alias("wider"))
    )


def _find_blocks(words: Words, units: Units) -> np.ndarray:
    """Return lines or paragraphs as four rows: first word, stop word, start offset and end offset (after the newline)."""
    lines = np.searchsorted(words.line_ends, words.starts)
    is_block_start = (np.diff(lines, prepend=-2) > units.paragraphs) | (
        np.diff(words.owners(), prepend=-1) > 0
    )
    boundaries = np.flatnonzero(np.append(is_block_start, True))
    first, stop = boundaries[:-1], boundaries[1:]
    line_starts = np.append(0, words.line_ends + 1)
    return np.stack(
        [first, stop, line_starts[lines[first]], line_starts[lines[stop - 1] + 1]]
    )


def _find_word_runs(words: Words, units: Units) -> np.ndarray:
    """Return runs that start at a window's minimum trigram hash, or begin or end a text, in `_find_blocks` format."""
    if units.passage_words is None or len(words.hashes) < units.run_words:
        return np.zeros((4, 0), np.int64)
    text_idx = words.owners()
    bounds = words.bounds()
    window_size = units.margin + 1
    positions, trigrams = words.ngrams(3)
    first = np.concatenate([bounds[:-1], bounds[1:] - units.run_words])[
        np.tile(np.diff(bounds) >= units.run_words, 2)
    ]
    valid_windows = np.flatnonzero(
        positions + units.passage_words <= bounds[text_idx[positions] + 1]
    )
    if len(valid_windows):
        first = np.append(
            first,
            positions[valid_windows]
            + sliding_window_view(trigrams, window_size).argmin(axis=1)[valid_windows],
        )
    first = np.unique(first)
    stop = first + units.run_words
    return np.stack(
        [first, stop, *_get_run_offsets(words, text_idx[first], first, stop)]
    )


def _get_run_offsets(
    words: Words, text_idx: np.ndarray, first: np.ndarray, stop: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of runs, including trailing punctuation and whitespace on the same line.

    A run that contains a text's first or last word extends to the start or end of that text.
    """
    bounds = words.bounds()
    line_ends = words.line_ends[
        np.searchsorted(words.line_ends, words.starts[stop - 1])
    ]
    ends = np.minimum(np.append(words.starts, len(words.joined))[stop], line_ends)
    starts = np.where(
        first == bounds[text_idx], words.text_starts[text_idx], words.starts[first]
    )
    return starts, np.where(
        stop == bounds[text_idx + 1], words.text_starts[text_idx + 1] - 1, ends
    )


def _find_units(texts: list[str], units: Units) -> _Occurrences:
    words = Words.of(texts)
    blocks = _find_blocks(words, units)
    candidates = np.hstack([blocks, _find_word_runs(words, units)])
    order = np.argsort(candidates[0], kind="stable")
    first, stop, starts, ends = candidates[:, order]
    text_idx = words.owners()[first]
    word_hashes = memoryview(words.hashes)
    digests = [
        xxhash.xxh3_128_digest(word_hashes[a:b])
        for a, b in zip(first.tolist(), stop.tolist())
    ]
    # In periodic text a unit overlaps its own duplicates, and removing those would corrupt the first occurrence.
    digest_codes = pa.array(digests, pa.binary()).dictionary_encode().indices.to_numpy()
    _, earliest, group = np.unique(
        text_idx * len(digests) + digest_codes, return_index=True, return_inverse=True
    )
    lower_bounds = np.where(
        earliest[group] == np.arange(len(digests)),
        words.bounds()[text_idx],
        stop[earliest[group]],
    )
    non_overlapping = first >= lower_bounds
    offsets = words.text_starts[text_idx]
    ends = np.minimum(ends, words.text_starts[text_idx + 1] - 1)
    digest_halves = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
    columns = (
        order >= blocks.shape[1],
        first,
        stop,
        lower_bounds,
        starts - offsets,
        ends - offsets,
        digest_halves,
    )
    text_idx = text_idx[non_overlapping]
    unit_idx = np.arange(len(text_idx)) - np.searchsorted(text_idx, text_idx)
    return _Occurrences(
        words,
        text_idx,
        unit_idx.astype(np.int32),
        *(column[non_overlapping] for column in columns),
    )


def _list_units(
    units: Units, only_short: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        occurrences = _find_units(batch["text"].to_pylist(), units)
        records = pa.record_batch(
            {
                "doc": batch["doc"].take(occurrences.owners),
                "rank": batch["rank"].take(occurrences.owners),
                "number": occurrences.numbers,
                "digest_high": occurrences.digests[:, 0],
                "digest_low": occurrences.digests[:, 1],
            }
        )
        yield (
            records.filter(
                ~occurrences.is_run
                & (occurrences.stops - occurrences.firsts < units.min_words)
            )
            if only_short
            else records
        )


def _mark_duplicates(
    units: Units, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Find and remove each text's duplicate spans. Removal is deferred if it has extendable boundaries (`edges`)."""
    for batch in split_batches(batches):
        texts = batch["text"].to_pylist()
        occurrences = _find_units(texts, units)
        is_kept, has_duplicates = occurrences.among(batch["kept"])
        spans = [[] for _ in texts]
        for text_idx, start, end in np.stack(
            [occurrences.owners, occurrences.starts, occurrences.ends], axis=1
        )[~is_kept].tolist():
            spans[text_idx].append((start, end))
        removed = [_merge_spans(text_spans) for text_spans in spans]
        boundaries = _find_extendable_boundaries(occurrences, ~is_kept, units.margin)
        deferred = set(occurrences.owners[boundaries.runs].tolist())
        yield pa.record_batch(
            {
                "doc": batch["doc"],
                "text": [
                    text if i in deferred else _remove_spans(text, removed[i])
                    for i, text in enumerate(texts)
                ],
                "removed": pa.array(removed, _SPANS_TYPE),
                "copied": _group_boundaries_by_text(
                    occurrences, occurrences.sides(has_duplicates, units.margin)
                ),
                "edges": _group_boundaries_by_text(
                    occurrences,
                    boundaries,
                    places=_get_boundary_offsets(occurrences, boundaries),
                ),
            }
        )


def _find_extendable_boundaries(
    occurrences: _Occurrences, is_removed: np.ndarray, margin: int
) -> _RunBoundaries:
    """Return the boundaries of removed runs that have a word within `margin` not covered by any removed unit."""
    size = len(occurrences.words.hashes) + 1
    coverage_deltas = np.bincount(
        occurrences.firsts[is_removed], minlength=size
    ) - np.bincount(occurrences.stops[is_removed], minlength=size)
    uncovered_prefix_sum = sizes_to_offsets(np.cumsum(coverage_deltas) == 0)
    boundaries = occurrences.sides(is_removed, margin)
    is_extendable = (
        uncovered_prefix_sum[boundaries.borders[:, 0]]
        != uncovered_prefix_sum[boundaries.borders[:, -1]]
    )
    return _RunBoundaries(*(column[is_extendable] for column in boundaries))


def _get_boundary_offsets(
    occurrences: _Occurrences, boundaries: _RunBoundaries
) -> pa.Array:
    """Return the text offset at which a removed span would start or end for each position in `boundaries.borders`."""
    text_idx = occurrences.owners[boundaries.runs, None]
    is_after = boundaries.is_after[:, None]
    firsts = np.where(
        is_after, occurrences.firsts[boundaries.runs, None], boundaries.borders
    )
    stops = np.where(
        is_after, boundaries.borders, occurrences.stops[boundaries.runs, None]
    )
    starts, ends = _get_run_offsets(occurrences.words, text_idx, firsts, stops)
    return _to_list_array(
        np.where(is_after, ends, starts) - occurrences.words.text_starts[text_idx],
        np.ones(starts.shape, bool),
    )


def _group_boundaries_by_text(
    occurrences: _Occurrences, boundaries: _RunBoundaries, **extra_fields: pa.Array
) -> pa.Array:
    """Return a list of boundaries per text, each with its run's digest, context word hashes and `extra_fields`."""
    context_hashes = occurrences.words.hashes[
        boundaries.borders[:, 1:] - boundaries.is_after[:, None]
    ]
    fields = {
        "digest_high": occurrences.digests[boundaries.runs, 0],
        "digest_low": occurrences.digests[boundaries.runs, 1],
        "is_after": boundaries.is_after,
        "neighbours": _to_list_array(context_hashes, np.diff(boundaries.borders) != 0),
        **extra_fields,
    }
    offsets = np.searchsorted(
        occurrences.owners[boundaries.runs],
        np.arange(len(occurrences.words.text_starts)),
    )
    return pa.ListArray.from_arrays(offsets, pa.record_batch(fields).to_struct_array())


def _to_list_array(values: np.ndarray, mask: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        sizes_to_offsets(mask.sum(axis=1)), values[mask].astype(np.int32)
    )


def _apply_removals(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        removed = [
            _merge_spans([(span["start"], span["end"]) for span in spans])
            for spans in batch["removed"].to_pylist()
        ]
        remaining = [
            _remove_spans(text, spans)
            for text, spans in zip(batch["text"].to_pylist(), removed)
        ]
        yield pa.record_batch(
            {
                "doc": batch["doc"],
                "text": remaining,
                "removed": pa.array(removed, _SPANS_TYPE),
            }
        )


def _merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def _remove_spans(text: str, spans: list[tuple[int, int]]) -> str:
    offsets = [0, *(offset for span in spans for offset in span), len(text)]
    return "".join(text[start:end] for start, end in zip(offsets[::2], offsets[1::2]))
