import random

import pytest
from pyspark.sql import functions as F

from channelmill.llm.substring_dedup import Units, deduplicate_substrings
from tests.comparison import to_records, to_sorted_tuples
from tests.llm.corpus import EDGE_CASE_ROWS, make_df, sort_rows, generate_text

BOILERPLATE_LINE = "Share this page with all of your friends"


def cleaned(spark, rows, **options):
    return dict(
        to_sorted_tuples(
            deduplicate_substrings(make_df(spark, rows), **options), "doc_id", "text"
        )
    )


def test_line_dedup_matches_sequential_reference(spark):
    rng = random.Random(1)
    lines = [generate_text(n, rng.randint(1, 12)) for n in range(60)]
    rows = [
        (n, "".join(line + "\n" for line in rng.choices(lines, k=rng.randint(0, 6))))
        for n in range(80)
    ]
    seen, expected = set(), {}
    for doc_id, text in rows:
        expected[doc_id] = ""
        for line in text.splitlines(keepends=True):
            expected[doc_id] += "" if line in seen and len(line.split()) >= 6 else line
            seen.add(line)
    assert cleaned(spark, rows[::-1], units=Units(passage_words=None)) == expected


def test_short_lines_are_deduplicated_only_when_frequent(spark):
    # Synthetic footer.
    footer = "Home\nAll rights reserved.\nReleased under the MIT license\n"
    bodies = {
        n: f"{generate_text(n, 8)}\n" + "Thank you\n" * (n > 0) for n in range(10)
    }
    rows = [(n, text + footer) for n, text in bodies.items()]
    assert cleaned(spark, rows) == bodies | {0: bodies[0] + footer}
    assert cleaned(spark, rows, rank=-F.col("doc_id")) == bodies | {
        9: bodies[9] + footer
    }


def test_short_line_frequency_counts_distinct_positions_not_duplicate_rows(spark):
    rows = [*[(1, "Thank you")] * 30, (None, "Thank you"), (2, "Read more\n" * 10)]
    assert cleaned(spark, rows) == {1: "Thank you", None: "Thank you", 2: "Read more\n"}


def test_units_are_normalised_and_spans_use_original_offsets(spark):
    uppercase_line = f"  {BOILERPLATE_LINE.upper().replace(' ', ',  ')}!\r\n"
    rows = [(1, BOILERPLATE_LINE), (2, f"😀 Größe\n{uppercase_line}The end")]
    first, second = sorted(
        to_records(deduplicate_substrings(make_df(spark, rows))),
        key=lambda row: row["doc_id"],
    )
    assert (first["text"], first["has_repeats"], first["removed"]) == (
        BOILERPLATE_LINE,
        False,
        [],
    )
    assert (first["longest_removed"], second["longest_removed"]) == (
        0,
        len(uppercase_line),
    )
    assert second["text"] == "😀 Größe\nThe end"
    assert (second["removed"], second["removed_chars"]) == (
        [{"start": 8, "end": 8 + len(uppercase_line)}],
        len(uppercase_line),
    )


def test_retained_copy_is_chosen_by_rank_then_id_then_offset_with_nulls_last(spark):
    rows = [
        (1, BOILERPLATE_LINE),
        (None, BOILERPLATE_LINE),
        (4, BOILERPLATE_LINE),
        (3, f"a\n{BOILERPLATE_LINE}\nb\n{BOILERPLATE_LINE}"),
        (2, BOILERPLATE_LINE),
    ]
    rank = F.when(F.col("doc_id") == 2, "late").when(
        ~F.col("doc_id").eqNullSafe(1), "early"
    )
    assert cleaned(spark, rows, rank=rank) == {
        None: "",
        1: "",
        2: "",
        3: f"a\n{BOILERPLATE_LINE}\nb\n",
        4: "",
    }


def test_whole_paragraphs_are_compared_ignoring_line_wrapping(spark):
    rows = [
        (1, f"{BOILERPLATE_LINE}\nand more"),
        (2, f"Own\n\n{BOILERPLATE_LINE} and\nmore\n\n{BOILERPLATE_LINE}"),
    ]
    assert (
        cleaned(spark, rows, units=Units(paragraphs=True))[2]
        == f"Own\n\n\n{BOILERPLATE_LINE}"
    )


@pytest.mark.parametrize("words", [50, 51, 137])
def test_removes_entire_inline_duplicate_passage_and_preserves_surrounding_text(
    spark, words
):
    rows, expected = [], {}
    for n in range(200):
        prefix, suffix = (
            generate_text((n, side), n % size).upper().replace(" ", f"{n} ")
            for side, size in enumerate((40, 23))
        )
        prefix = prefix and f"{prefix}{n} "
        suffix = suffix and f"{n}{suffix}"
        rows.append((n, f"{prefix}{generate_text(n // 2, words)}. {suffix}"))
        expected[n] = prefix + suffix if n % 2 else rows[n][1]
    assert cleaned(spark, rows) == expected


def test_extended_spans_use_original_offsets_in_duplicate_rows_and_within_a_document(
    spark,
):
    passage = generate_text("passage", 70)
    first_text = f"{passage} one {passage} two"
    second_text = f"😀 Größe {passage.upper()}, three"
    result = deduplicate_substrings(
        make_df(
            spark,
            [
                (1, first_text),
                (1, first_text),
                (None, second_text),
                (None, second_text),
            ],
            clashing=True,
        )
    )
    assert to_sorted_tuples(
        result.select("doc_id", "text", "removed.start", "removed_chars")
    ) == [
        *[(None, "😀 Größe three", [8], len(passage) + 2)] * 2,
        *[(1, f"{passage} one two", [len(passage) + 5], len(passage) + 1)] * 2,
    ]


def test_duplicate_document_is_emptied_including_short_lines(spark):
    text = f'"Title"\n{generate_text(1, 90)}\nBye.\n'
    assert cleaned(spark, [(1, text), (2, text)]) == {1: text, 2: ""}


def test_periodic_text_keeps_first_occurrence_intact(spark):
    assert cleaned(spark, [(1, "la " * 500)])[1] == "la " * 35


def test_edge_case_rows_are_preserved(odd, empty):
    assert to_sorted_tuples(deduplicate_substrings(odd), "doc_id", "text") == sort_rows(
        (n, text or "") for n, text in EDGE_CASE_ROWS
    )
    assert to_sorted_tuples(deduplicate_substrings(empty)) == []


def test_rejects_run_length_greater_than_passage_length():
    with pytest.raises(ValueError):
        Units(passage_words=20)
