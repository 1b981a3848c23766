"""All names, addresses, numbers and keys in these tests are synthetic."""

import random
import re

import numpy as np
import pytest

from channelmill.llm.pii import (
    find_candidate_spans,
    estimate_labeler_accuracies,
    detect_pii,
)
from tests.comparison import to_records, to_sorted_tuples
from tests.llm.corpus import EDGE_CASE_ROWS, make_df, sort_rows

BASE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind, value):
    digits = [int(c) for c in reversed(value) if c.isdigit()]
    passes_luhn = (
        sum(sum(divmod(digit * (1 + i % 2), 10)) for i, digit in enumerate(digits)) % 10
        == 0
    )
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    return {
        "email": True,
        "card": 13 <= len(digits) <= 19 and passes_luhn,
        "phone": 9 <= len(digits) <= 15,
    }[kind]


def found(spark, texts, base):
    rows = sorted(
        to_records(detect_pii(make_df(spark, enumerate(texts)))),
        key=lambda row: row["doc_id"],
    )
    return [
        [(s["kind"], s["start"], s["end"]) for s in row["spans"] if s["base"] == base]
        for row in rows
    ]


def test_base_spans_match_reference_regexes_on_fuzzed_text(spark):
    rng = random.Random(5)
    fragments = [
        *"@.-_+ ()\n😀é",
        *"0159",
        "a",
        "b.c",
        "x@y.z",
        "255.",
        "256.",
        "1.2.",
        "0007",
    ]
    fragments += ["4111 1111 1111 1111", "+49 30"]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 60))) for _ in range(1_500)
    ]
    expected = [
        [
            (kind, *m.span())
            for kind, p in BASE_PATTERNS.items()
            for m in re.finditer(p, text)
            if is_valid(kind, m[0])
        ]
        for text in texts
    ]
    assert {kind for spans in expected for kind, _, _ in spans} == set(BASE_PATTERNS)
    assert found(spark, texts, base=True) == expected


def test_labeler_votes_detect_pii_missed_by_base_patterns_and_reject_false_positives(
    spark,
):
    cases = {
        "Please call (415) 555-0134 today": [("phone", "(415) 555-0134")],
        "mail jo.doe [at] example [dot] org now": [
            ("email", "jo.doe [at] example [dot] org")
        ],
        "Dear Maria Quenby, your SSN is 219-09-9999.": [
            ("national_id", "219-09-9999"),
            ("name", "Maria Quenby"),
        ],
        "she lives at 12 Fennel Street since May": [("address", "12 Fennel Street")],
        'password = "k3y9made8up7for6this5test"': [
            ("secret", "k3y9made8up7for6this5test")
        ],
        "ring +1 (415) 555-0134": [],
        "see commit 0a1b2c3d4e5f60718293a4b5c6d7e8f9 under the Apache License": [],
        "order 7000111122223334 of 2024, version 1.2.3.400, at Martin Street, id 000-12-3456": [],
    }
    spans_by_doc = found(spark, list(cases), base=False)
    assert [
        [(kind, text[start:end]) for kind, start, end in spans]
        for text, spans in zip(cases, spans_by_doc)
    ] == list(cases.values())


def test_estimates_labeler_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.75, 0.65])
    true_labels = np.where(rng.random((40_000, 1)) < 0.35, 1, -1)
    votes = (
        true_labels
        * np.where(rng.random((40_000, 4)) < accuracies, 1, -1)
        * (rng.random((40_000, 4)) < 0.8)
    )
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    estimated, priors, _ = estimate_labeler_accuracies(
        patterns, np.ones((len(patterns), 1)), counts
    )
    assert estimated == pytest.approx(accuracies, abs=0.02) and priors == pytest.approx(
        [0.35], abs=0.02
    )


def test_handles_long_character_runs_and_many_spans_in_linear_time(spark):
    texts = [
        "1" * 300_000,
        "a" * 300_000 + " @",
        "x@" + "y." * 100_000 + "z",
        "é a@b.org" * 20_000,
    ]
    spans = found(spark, texts, base=True)
    assert spans[:3] == [[], [], [("email", 0, len(texts[2]))]]
    assert spans[3] == [("email", 9 * n + 2, 9 * n + 9) for n in range(20_000)]


def test_handles_edge_case_rows(spark, odd, empty):
    assert to_sorted_tuples(detect_pii(odd)) == sort_rows(
        (doc_id, []) for doc_id, _ in EDGE_CASE_ROWS
    )
    assert to_sorted_tuples(detect_pii(empty)) == []
    duplicates_df = make_df(
        spark, [(None, "a@b.org c@d.org")] * 2 + [(None, "none")], clashing=True
    )
    assert to_sorted_tuples(detect_pii(duplicates_df).select("spans.end")) == [
        ([],),
        ([7, 15],),
        ([7, 15],),
    ]


def test_query_plans_contain_no_python_udfs(odd, capsys):
    find_candidate_spans(odd).explain()
    detect_pii(odd).explain()
    assert not re.search("Python|Pandas|Arrow", capsys.readouterr().out)
