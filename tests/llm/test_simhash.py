import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from channelmill.llm.simhash import (
    block_masks,
    build_similarity_edges,
    drop_near_duplicates,
    find_near_duplicates,
)
from channelmill.settings import TILE_SIZE
from channelmill.workspace import materialize
from tests.comparison import to_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    replace_every_nth_word,
    make_df,
    sort_rows,
    generate_text,
)


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = (
        [" ".join(words[n : n + 4]) for n in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return components


def find_near_duplicate_pairs(fingerprints):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= 4
    ]


def test_near_duplicate_groups_match_brute_force(spark):
    rows = [
        (100 + n, replace_every_nth_word(generate_text(n % 6, 400), 60 + 9 * n, n))
        for n in range(60)
    ] + EDGE_CASE_ROWS
    doc_fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    fingerprints = {fingerprint for _, fingerprint in doc_fingerprints}
    components = reference_components(
        fingerprints, find_near_duplicate_pairs(fingerprints)
    )
    assert max(map(len, components.values())) > 3
    expected = []
    for doc_id, fingerprint in doc_fingerprints:
        member_ids = [
            member_id
            for member_id, other in doc_fingerprints
            if other in components[fingerprint]
        ]
        expected.append(
            (
                doc_id,
                f"{fingerprint:016x}",
                min(set(member_ids) - {None}, default=None),
                len(member_ids),
            )
        )
    assert to_sorted_tuples(
        find_near_duplicates(make_df(spark, rows, clashing=True))
    ) == sort_rows(expected)


@pytest.mark.parametrize("tile", [256, 5])
def test_edges_preserve_connectivity_of_dense_cluster_and_long_chain(
    spark, configure, tile
):
    configure({TILE_SIZE.key: tile})
    rng = random.Random(2)
    center = rng.getrandbits(64)
    chain = [rng.getrandbits(64)]
    cluster = {
        center ^ sum(1 << bit for bit in rng.sample(range(40, 64), rng.randint(3, 9)))
        for _ in range(300)
    }
    for _ in range(100):
        chain.append(
            chain[-1]
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.choice([4, 4, 4, 5])))
        )
    fingerprints = (
        np.array(sorted({*cluster, *chain}), np.uint64).view(np.int64).tolist()
    )
    edges_df = build_similarity_edges(
        spark.createDataFrame([(fp,) for fp in fingerprints], "fingerprint bigint"),
        4,
        materialize,
    )
    assert reference_components(
        fingerprints, to_sorted_tuples(edges_df)
    ) == reference_components(fingerprints, find_near_duplicate_pairs(fingerprints))


@pytest.mark.parametrize(
    ("fingerprints", "tables"), [(10**5, 5), (10**8, 15), (10**10, 35), (10**11, 70)]
)
def test_block_masks_scale_with_corpus_size_without_false_negatives(
    fingerprints, tables
):
    masks = block_masks(4, fingerprints, 128)
    rng = random.Random(0)
    assert len(masks) == tables
    for _ in range(2_000):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(not mask & flipped_bits for mask in masks)


def test_keeps_one_row_per_group_and_preserves_columns(odd, empty):
    deduped_df = drop_near_duplicates(odd)
    assert deduped_df.columns == odd.columns
    assert to_sorted_tuples(deduped_df, "doc_id", "text") == sort_rows(
        set(EDGE_CASE_ROWS) - {(2, ""), (3, " \n\t "), (None, None)}
    )
    assert to_sorted_tuples(drop_near_duplicates(empty)) == []
