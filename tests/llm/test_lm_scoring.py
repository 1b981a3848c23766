import math
import re
from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from channelmill.llm.lattice import Lattice
from channelmill.llm.lm_scoring import SubwordModel, score_documents
from channelmill.llm.queries import SUBWORD_VOCABULARY
from channelmill.llm.tokens import vocabulary_file
from tests.comparison import to_sorted_tuples
from tests.llm.corpus import EDGE_CASE_ROWS, make_df, sort_rows, generate_text

SCORES = {
    b"a": -2.0,
    b"b": -2.5,
    b"ab": -3.0,
    b"ba": -4.0,
    b"aba": -3.5,
    b" a": -1.0,
    b"zz": -5.0,
    "é".encode(): -6.0,
}
PIECES = list(dict.fromkeys([*(bytes([n]) for n in range(256)), *SCORES]))
MODEL = SubwordModel.from_scores(SCORES)
WEIGHTS = dict(zip(PIECES, MODEL.log_weights))


def iter_segmentations(word):
    if not word:
        yield []
    for n in range(1, len(word) + 1):
        if word[:n] in WEIGHTS:
            yield from ([word[:n], *rest] for rest in iter_segmentations(word[n:]))


@cache
def plain_forward(data):
    log_alpha = [0.0]
    for end in range(1, len(data) + 1):
        path_scores = [
            log_alpha[n] + WEIGHTS.get(data[n:end], -np.inf)
            for n in range(max(end - 3, 0), end)
        ]
        log_alpha.append(np.logaddexp.reduce(path_scores))
    return log_alpha[-1]


def reference_tokenize(text):
    return [*(text or "").encode().lower().split(), None]


@settings(deadline=None, database=None)
@given(st.lists(st.text("abé z", min_size=1, max_size=8), min_size=1, max_size=4))
def test_forward_backward_matches_brute_force_segmentation(words):
    likelihoods = []
    expected_counts = np.zeros(len(MODEL.log_weights))
    for count, word in enumerate(words, 1):
        paths = [
            (path, math.exp(sum(map(WEIGHTS.get, path))))
            for path in iter_segmentations(word.encode())
        ]
        likelihoods.append(sum(weight for _, weight in paths))
        for path, weight in paths:
            np.add.at(
                expected_counts,
                list(map(PIECES.index, path)),
                count * weight / likelihoods[-1],
            )
    lattice = Lattice(MODEL.trie, pa.array(words))
    assert lattice.log_likelihoods(MODEL.log_weights) == pytest.approx(
        np.log(likelihoods)
    )
    assert lattice.expected_uses(
        MODEL.log_weights, np.arange(1, len(words) + 1)
    ) == pytest.approx(expected_counts)


@pytest.mark.parametrize("common_bytes", [0, 5_000, 2**23])
def test_edge_case_scores_match_reference_regardless_of_broadcast_size(
    odd, common_bytes
):
    counts = Counter(
        token
        for doc_id, text in EDGE_CASE_ROWS
        if doc_id != 6
        for token in reference_tokenize(text)
    )
    expected = []
    for doc_id, text in EDGE_CASE_ROWS:
        tokens = reference_tokenize(text)
        baseline = sum(
            np.log10(
                (np.array([counts[t] for t in tokens]) + 0.1)
                / (counts.total() + 0.1 * (len(counts) + 1))
            )
        )
        score = (
            sum(plain_forward(b" " + word) for word in tokens[:-1])
            + MODEL.log_weights[-1]
        ) / math.log(10)
        expected.append(
            (
                doc_id,
                doc_id == 6,
                len(tokens),
                sum(t in counts for t in tokens),
                counts.total(),
                baseline,
                score,
            )
        )
    actual = to_sorted_tuples(
        score_documents(
            odd, MODEL, F.col("doc_id") == 6, passes=0, common_bytes=common_bytes
        )
    )
    assert [(r[:5], r[5:]) for r in actual] == [
        (r[:5], pytest.approx(r[5:], rel=1e-9)) for r in sort_rows(expected)
    ]


def test_training_improves_held_out_likelihood_and_ranks_text_above_noise(spark):
    model = SubwordModel.from_file(vocabulary_file(SUBWORD_VOCABULARY))
    assert np.exp(model.log_weights).sum() == pytest.approx(1)
    held_out = generate_text("unseen", 200)
    rows = [
        (-2, re.sub("[aeiou]", "x", held_out)),
        (-1, held_out),
        *((n, generate_text(n, 300)) for n in range(60)),
    ]
    scores_before, scores_after = (
        dict(
            to_sorted_tuples(
                score_documents(
                    make_df(spark, rows), model, F.col("doc_id") < 0, passes
                ),
                "doc_id",
                "score",
            )
        )
        for passes in (0, 2)
    )
    assert (
        0 > scores_after[-1] > scores_before[-1] and scores_after[-1] > scores_after[-2]
    )


def test_handles_empty_training_set(spark, empty):
    assert to_sorted_tuples(score_documents(empty, MODEL)) == []
    [row] = to_sorted_tuples(
        score_documents(make_df(spark, [(1, None)]), MODEL, F.lit(True))
    )
    assert row == pytest.approx((1, True, 1, 0, 0, 0.0, -3.0))
