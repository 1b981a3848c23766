import random

import pytest

from channelmill.llm.toxicity import drop_toxic, score_toxicity, train_toxicity
from tests.comparison import to_sorted_tuples
from tests.llm.corpus import EDGE_CASE_ROWS, make_df, sort_rows, generate_text

# Synthetic words used as placeholders for insults.
INSULTS = ["zwackhead", "quixwort", "jyxcrawler", "vuzzwhack", "wychjaw"]
NEUTRAL_WORDS = generate_text("everyday", 400).split()


def text(seed, num_neutral_words, insults=0):
    rng = random.Random(seed)
    words = rng.choices(NEUTRAL_WORDS, k=num_neutral_words) + rng.choices(
        INSULTS, k=insults
    )
    return " ".join(rng.sample(words, len(words)))


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    """Train a model on noisy labels and many near-duplicates of one toxic document containing benign rare words."""
    rows = [
        (n, text(n, 30 + n, insults=(n % 5 == 0) * (2 + n % 4))) for n in range(400)
    ]
    rows += [
        (n, f"{generate_text('harmless', 20)} {text(0, 30, insults=3)} {n}")
        for n in range(1_000, 1_150, 5)
    ]
    labels = [(n, int(n % 5 == 0)) for n, _ in rows] + [
        (None, 1),
        (1, None),
        (5, 0),
        (10, 1),
        (9_999, 1),
        (401, 0),
    ]
    docs_df = make_df(spark, [*rows, rows[0], (401, None), (None, "x")], clashing=True)
    return train_toxicity(
        docs_df,
        make_labels_df(spark, labels),
        docs_per_class=200,
        dictionary_bytes=2_048,
    )


def test_classifies_unseen_documents(spark, model):
    rows = [
        (n, text(n, 20 + n % 300, insults=3 * (n % 2)).title())
        for n in range(2_000, 2_200)
    ]
    assert to_sorted_tuples(
        score_toxicity(make_df(spark, rows), model), "doc_id", "predicted"
    ) == [(n, n % 2) for n, _ in rows]


def test_toxic_dictionary_contains_only_insults(model):
    assert sorted(model.dictionaries.toxic.decode().split()) == sorted(INSULTS)
    assert 0 < len(model.dictionaries.ordinary) <= 2_048


def test_detects_insults_at_end_of_long_document(spark, model):
    rows = [(1, text(1, 50_000)), (2, f"{text(1, 50_000)} {text(2, 60, insults=8)}")]
    assert to_sorted_tuples(drop_toxic(make_df(spark, rows), model), "doc_id") == [(1,)]


def test_edge_case_rows_are_scored_and_retained(odd, empty, model):
    scores = to_sorted_tuples(score_toxicity(odd, model), "doc_id", "score")
    assert [score for doc_id, score in scores if doc_id in (1, 2, 3)] == [0, 0, 0]
    assert len({score for doc_id, score in scores if doc_id == 5}) == 1
    filtered_df = drop_toxic(odd, model)
    assert (filtered_df.columns, to_sorted_tuples(filtered_df, "doc_id", "text")) == (
        odd.columns,
        sort_rows(EDGE_CASE_ROWS),
    )
    assert to_sorted_tuples(score_toxicity(empty, model)) == []


@pytest.mark.parametrize("marks", [[], [(5, 1), (6, 1)]])
def test_drops_nothing_when_training_labels_lack_a_class(spark, odd, marks):
    assert drop_toxic(
        odd, train_toxicity(odd, make_labels_df(spark, marks), window_words=2)
    ).count() == len(EDGE_CASE_ROWS)
