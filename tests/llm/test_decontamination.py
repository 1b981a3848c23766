import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from channelmill.llm import bloom
from channelmill.llm.decontamination import (
    SearchConfig,
    SeedFilter,
    contamination_report,
    drop_contaminated,
    find_leaks,
    smith_waterman,
)
from tests.comparison import to_records, to_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    replace_every_nth_word,
    make_df,
    sort_rows,
    generate_text,
)

BENCHMARK_ITEM = generate_text("item", 30)


def items(spark, *rows):
    return make_df(spark, rows, id_col="item_id")


def reference_score(a, b):
    row, best_score = [0] * (len(b) + 1), 0
    for x in a:
        prev_row, row = row, [0]
        for n, y in enumerate(b):
            row.append(
                max(
                    0,
                    prev_row[n] + (2 if x == y else -1),
                    prev_row[n + 1] - 1,
                    row[n] - 1,
                )
            )
        best_score = max(best_score, *row)
    return best_score


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 4), max_size=15), st.lists(st.integers(0, 4), max_size=25)
)
def test_smith_waterman_score_matches_reference(a, b):
    assert smith_waterman(np.array(a), np.array(b))[0] == reference_score(a, b)


def test_leaks_match_brute_force_even_with_saturated_bloom_filter(spark, monkeypatch):
    rng = random.Random(3)
    questions = [
        (n, generate_text(("question", n), rng.randint(15, 50))) for n in range(8)
    ]

    def perturb(text):
        words = text.split()
        for _ in range(rng.randint(0, 3)):
            start = rng.randrange(len(words))
            words[start : start + rng.randint(0, 2)] = generate_text(
                rng.random(), rng.randint(0, 3)
            ).split()
        return " ".join(words)

    doc_parts = [
        [
            generate_text((n, k), 40) + " " + perturb(rng.choice(questions)[1])
            for k in range(n % 3)
        ]
        for n in range(45)
    ]
    rows = [
        (n, " ".join([*parts, generate_text(n, n)]))
        for n, parts in enumerate(doc_parts)
    ]
    scores = [
        (n, k, reference_score(q.split(), text.split()), len(q.split()))
        for n, text in rows
        for k, q in questions
    ]
    expected = [
        (n, k, score)
        for n, k, score, length in scores
        if score >= SearchConfig().needed_score(length)
    ]
    assert len(expected) > 30
    for max_bits in (2**28, 64):
        monkeypatch.setattr(bloom, "_MAX_BITS", max_bits)
        leaks_df = find_leaks(make_df(spark, rows), items(spark, *questions))
        assert (
            to_sorted_tuples(leaks_df.select("doc.doc_id", "item_id", "score"))
            == expected
        )


def test_report_locates_edited_copies_and_ignores_short_overlaps(spark):
    words = BENCHMARK_ITEM.split()
    prefix = f"😀 {generate_text(0, 5_000)}. "
    rows = [
        (
            1,
            f"{prefix}{BENCHMARK_ITEM.upper()}! {generate_text(1, 9)} {BENCHMARK_ITEM}",
        ),
        (2, replace_every_nth_word(BENCHMARK_ITEM, 4)),
        (3, " ".join(words[15:] + words[:15])),
        (4, f"{generate_text(4, 20)} {' '.join(words[3:9])} {generate_text(5, 20)}"),
        (5, " ".join(reversed(words))),
    ]
    report = {
        row["doc_id"]: row
        for row in to_records(
            contamination_report(
                make_df(spark, rows), items(spark, (7, BENCHMARK_ITEM))
            )
        )
    }
    assert [report[n]["contaminated"] for n in range(1, 6)] == [
        True,
        True,
        True,
        False,
        False,
    ]
    expected_span = {"start": len(prefix), "end": len(prefix) + len(BENCHMARK_ITEM)}
    assert report[1]["leaks"] == [
        {"item_id": 7, "score": 60, "similarity": 1.0, **expected_span}
    ]
    assert (report[4]["leaks"], report[4]["n_items"], report[4]["similarity"]) == (
        [],
        0,
        0.0,
    )


def test_seed_search_window_is_sized_by_longest_matching_item(spark):
    ngrams = np.random.default_rng(0).integers(0, 2**64, 4, np.uint64)
    short, shared, long, _ = ngrams.view(np.int64).tolist()
    seeds_df = spark.createDataFrame(
        [(short, 20), (shared, 20), (shared, 300), (long, 50_000)],
        "seed long, length long",
    )
    candidate_indices, window_sizes = SeedFilter.of(seeds_df).passing(ngrams)
    assert (candidate_indices.tolist(), window_sizes.tolist()) == (
        [0, 1, 2],
        [64, 1_024, 131_072],
    )


def test_fully_aligns_short_and_long_items_in_same_partition(spark):
    long_item = generate_text("essay", 1_500)
    rows = [
        (
            1,
            f"{BENCHMARK_ITEM} {generate_text(1, 200)} {long_item} {generate_text(2, 9_000)}",
        ),
        (2, f"{generate_text(3, 500)} {BENCHMARK_ITEM}"),
        (3, long_item),
    ]
    leaks_df = find_leaks(
        make_df(spark, rows).coalesce(1),
        items(spark, (7, BENCHMARK_ITEM), (8, long_item)),
    )
    assert to_sorted_tuples(leaks_df.select("doc.doc_id", "item_id", "similarity")) == [
        (1, 7, 1),
        (1, 8, 1),
        (2, 7, 1),
        (3, 8, 1),
    ]


def test_detects_item_present_in_every_document(spark):
    rows = [(n, f"{generate_text(n, 2)} {BENCHMARK_ITEM}") for n in range(1_500)]
    assert drop_contaminated(
        make_df(spark, rows), items(spark, (1, BENCHMARK_ITEM))
    ).isEmpty()


def test_detects_partial_and_edited_leaks_for_all_item_duplicates_and_variants(spark):
    words = BENCHMARK_ITEM.split()
    item_rows = [
        (n, BENCHMARK_ITEM.upper() if n % 2 else BENCHMARK_ITEM) for n in range(20)
    ]
    item_rows += [
        (n, f"{BENCHMARK_ITEM} {generate_text(('variant', n), 6)}")
        for n in range(20, 40)
    ]
    texts = [
        replace_every_nth_word(BENCHMARK_ITEM, 4),
        *(" ".join(words[start : start + 13]) for start in range(18)),
    ]
    leaks_df = find_leaks(
        make_df(spark, [*enumerate(texts), (99, generate_text(99, 5_000))]),
        items(spark, *item_rows),
    )
    expected = [
        (n, k, reference_score(q.lower().split(), text.split()))
        for n, text in enumerate(texts)
        for k, q in item_rows
    ]
    assert (
        to_sorted_tuples(leaks_df.select("doc.doc_id", "item_id", "score")) == expected
    )


def test_seeds_cover_leaks_containing_only_common_words(spark):
    common_words = generate_text("common", 13).split()
    item_rows = [
        (1, f"{BENCHMARK_ITEM} {' '.join(common_words)}"),
        (2, f"{' '.join(common_words[:8])} {generate_text('rare', 12)}"),
    ]
    rows = [
        (1, " ".join(common_words)),
        (2, " ".join(common_words[:8])),
        (3, " ".join(f"{word} " * 2_000 for word in common_words)),
    ]
    leaks_df = find_leaks(make_df(spark, rows), items(spark, *item_rows))
    assert to_sorted_tuples(leaks_df.select("doc.doc_id", "item_id", "score")) == [
        (1, 1, 26),
        (1, 2, 16),
        (2, 2, 16),
    ]


def test_handles_edge_case_documents_and_benchmark_items(spark, odd, empty):
    tail = " ".join(generate_text("very long", 60_000).split()[-20:])
    item_rows = [
        (1, None),
        (2, ""),
        (3, "One"),
        (None, generate_text("no id", 30)),
        (4, tail),
        *[(5, generate_text("other text", 5))] * 2,
    ]
    clean_df = drop_contaminated(odd, items(spark, *item_rows))
    contaminated = [
        (None, generate_text("no id", 30)),
        (2**62, generate_text("very long", 60_000)),
        (6, generate_text("other text", 40)),
    ]
    assert clean_df.columns == odd.columns
    assert to_sorted_tuples(clean_df, "doc_id", "text") == sort_rows(
        row for row in EDGE_CASE_ROWS if row not in contaminated
    )
    assert to_sorted_tuples(
        contamination_report(odd, items(spark)), "contaminated"
    ) == [(False,)] * len(EDGE_CASE_ROWS)
    assert to_sorted_tuples(contamination_report(empty, items(spark, *item_rows))) == []
