"""Cluster near-duplicate documents by SimHash fingerprint, using pigeonhole blocking (Manku et al., 2007)."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import combinations, count, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelmill.functions.columns import named_struct
from channelmill.llm.bloom import filter_with_bloom
from channelmill.llm.documents import (
    DOC_KEY_FIELD,
    doc_key,
    select_keyed_texts,
    split_batches,
)
from channelmill.operators.components import connected_components
from channelmill.operators.skew import salted_lookup
from channelmill.settings import SHUFFLE_TASKS, TILE_SIZE
from channelmill.workspace import materialize, staging

SEED = 42

_SHINGLE_BATCH_SIZE = 2**15
_EDGE_BATCH_SIZE = 2**20


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the 64-bit SimHash of a text, or 0 if it has no words.

    A bit is set if it is set in the XXH64 hashes of more than half of the shingles. Only A-Z are lowercased, and
    words are split on ASCII whitespace. A text shorter than `shingle_words` is treated as a single shingle.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little")


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Cluster documents into connected components of fingerprints within Hamming distance `max_distance`.

    No matching pair is missed. Returns one row per input row with `doc_id`, `fingerprint` (16 hex digits),
    `component_id` (the smallest id in the component) and `component_size` (its row count). Null texts and texts
    without words have fingerprint 0 and are matched like any other. Null ids sort last, so `component_id` is null
    only if every id in the component is null.
    """
    return _cluster_documents(
        docs, shingle_words, max_distance, id_col, text_col
    ).select(
        "doc.doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("first.doc.doc_id").alias("component_id"),
        F.col("rows").alias("component_size"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row per `find_near_duplicates` component, choosing one with the smallest id."""
    members = _cluster_documents(
        docs, shingle_words, max_distance, id_col, text_col
    ).filter("rows > 1")
    members = materialize(
        members.selectExpr("doc", "doc != first.doc AS is_spare").distinct()
    )

    def deduplicate(candidates: DataFrame, key: str) -> DataFrame:
        duplicate_keys = members.filter("is_spare").select(F.col("doc").alias(key))
        return candidates.dropDuplicates([key]).join(duplicate_keys, key, "left_anti")

    return filter_with_bloom(
        docs, doc_key(docs[id_col], docs[text_col]), members, deduplicate
    )


def block_masks(
    max_distance: int, num_fingerprints: int, bucket_size: int
) -> list[int]:
    """Return bit masks such that any two fingerprints within `max_distance` are equal under at least one mask.

    When split into n blocks, such fingerprints match on at least n - `max_distance` blocks. This uses the smallest
    n for which `num_fingerprints` random fingerprints average at most `bucket_size` per bucket. A larger n gives
    longer blocking keys, but more of them.
    """
    if not 0 <= max_distance < 32:
        raise ValueError("The distance must be from 0 to 31 bits.")
    for num_blocks in count(max_distance + 1):
        if num_fingerprints <= bucket_size * 2 ** (
            64 * (num_blocks - max_distance) / num_blocks
        ):
            bit_offsets = [64 * i // num_blocks for i in range(num_blocks + 1)]
            masks = [2**high - 2**low for low, high in pairwise(bit_offsets)]
            return [
                sum(subset) for subset in combinations(masks, num_blocks - max_distance)
            ]


def build_similarity_edges(
    fingerprints: DataFrame, max_distance: int, stage: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return edges (`low` < `high`) that yield the same connected components as all pairs within `max_distance`.

    `fingerprints` must be distinct and materialized. To handle skew, buckets larger than the tile size are split
    into slices, and each pair of slices becomes one row, so a huge cluster of near duplicates is spread across all
    tasks. Each task emits only a spanning forest of the pairs it verifies.
    """
    spark = fingerprints.sparkSession
    tile_size = TILE_SIZE.get(spark)
    masks = np.array(
        block_masks(max_distance, fingerprints.count(), -(-tile_size // 2)), np.uint64
    ).view(np.int64)
    bucketed = fingerprints.select(
        "fingerprint",
        F.explode(F.lit(masks.tolist()).cast("array<bigint>")).alias("mask"),
    )
    # Hash collisions only merge buckets, which is safe because every candidate pair is verified.
    bucketed = bucketed.select(
        "fingerprint", F.expr("xxhash64(mask, fingerprint & mask) AS bucket")
    )
    large_buckets = (
        bucketed.groupBy("bucket")
        .agg(F.ceil(F.count("*") / tile_size).alias("slices"))
        .filter("slices > 1")
    )
    with_slice_counts = salted_lookup(
        bucketed, stage(large_buckets), "bucket", "left"
    ).fillna({"slices": 1})
    slices = with_slice_counts.groupBy(
        "bucket",
        "slices",
        F.pmod(F.xxhash64("fingerprint"), F.col("slices")).alias("slice"),
    )
    slices = stage(
        slices.agg(F.collect_list("fingerprint").alias("some")).filter(
            "slices > 1 OR size(some) > 1"
        )
    )
    left = slices.selectExpr(
        "bucket", "slice AS a", "explode(sequence(slice, slices - 1)) AS b", "some"
    )
    right = slices.selectExpr(
        "bucket", "explode(sequence(0L, slice)) AS a", "slice AS b", "some AS others"
    )
    left, right = (
        side.repartition(SHUFFLE_TASKS.get(spark), "bucket", "a", "b")
        for side in (left, right)
    )
    tiles = left.join(right, ["bucket", "a", "b"]).select("some", "others")
    return stage(
        tiles.mapInArrow(
            partial(_verify_tiles, max_distance), "low bigint, high bigint"
        ).distinct()
    )


def _cluster_documents(
    docs: DataFrame, shingle_words: int, max_distance: int, id_col: str, text_col: str
) -> DataFrame:
    """Return each row's `doc` and `fingerprint`, with its component's representative (`first`) and size (`rows`)."""
    texts = select_keyed_texts(docs, id_col, text_col)
    fingerprints = materialize(
        texts.mapInArrow(
            partial(_compute_fingerprints, shingle_words),
            f"{DOC_KEY_FIELD}, fingerprint bigint",
        )
    )
    with staging(docs.sparkSession) as stage:
        first_doc = F.min(named_struct(no_id=F.isnull("doc.doc_id"), doc="doc"))
        nodes = stage(
            fingerprints.groupBy("fingerprint").agg(
                first_doc.alias("first"), F.count("*").alias("rows")
            )
        )
        components = connected_components(
            build_similarity_edges(nodes, max_distance, stage), salted_lookup
        )
        labeled = nodes.join(
            components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        )
        labeled = stage(
            labeled.withColumn("component", F.coalesce("component", "fingerprint"))
        )
        component_stats = labeled.groupBy("component").agg(
            F.min("first").alias("first"), F.sum("rows").alias("rows")
        )
        clusters = salted_lookup(
            labeled.select("fingerprint", "component"), component_stats, "component"
        ).drop("component")
        return salted_lookup(fingerprints, materialize(clusters), "fingerprint")


def _compute_fingerprints(
    shingle_words: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        values = [
            fingerprint(text, shingle_words)
            for text in batch["text"].cast(pa.large_binary()).to_pylist()
        ]
        yield pa.record_batch(
            {
                "doc": batch["doc"],
                "fingerprint": np.array(values, np.uint64).view(np.int64),
            }
        )


def _verify_tiles(
    max_distance: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    edge_buffer, num_buffered = [], 0
    for batch in batches:
        for tile in zip(batch["some"], batch["others"]):
            left, right = (side.values.to_numpy() for side in tile)
            distances = np.bitwise_count((left[:, None] ^ right).view(np.uint64))
            left_idx, right_idx = np.nonzero(
                (distances <= max_distance) & (distances > 0)
            )
            if len(left_idx):
                edge_buffer.append(np.stack([left[left_idx], right[right_idx]]))
                num_buffered += len(left_idx)
            if num_buffered > _EDGE_BATCH_SIZE:
                yield _to_star_edges(np.hstack(edge_buffer))
                edge_buffer, num_buffered = [], 0
    if edge_buffer:
        yield _to_star_edges(np.hstack(edge_buffer))


def _to_star_edges(edges: np.ndarray) -> pa.RecordBatch:
    """Reduce each connected component of `edges` to a star centered on its smallest node."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    parents = np.arange(len(nodes))
    while np.any((roots := parents[endpoints])[0] != roots[1]):
        np.minimum.at(parents, roots.max(axis=0), roots.min(axis=0))
        while np.any(parents[parents] != parents):
            parents = parents[parents]
    is_leaf = parents != np.arange(len(nodes))
    return pa.record_batch({"low": nodes[parents[is_leaf]], "high": nodes[is_leaf]})
