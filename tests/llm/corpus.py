"""Small synthetic corpora for the tests."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

Row = tuple[int | None, str | None]

# Column names the operators use internally. Input columns with these names must be preserved and not affect results.
CONFLICTING_COLUMNS = """
    doc key row file rank score length offset piece ids fingerprint digest kept spans kind start held_out toxic word
    _metadata _salt _hash sequence_id item_id text_hash a.b
""".split()


def generate_text(seed: object, num_words: int) -> str:
    """Generate `num_words` random words from a vocabulary large enough that different seeds share no phrases."""
    rng = random.Random(str(seed))
    syllables = [
        consonant + vowel for consonant in "bdfgklmnprst" for vowel in "aeiouéö"
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def replace_every_nth_word(text: str, n: int, seed: object = 0) -> str:
    """Replace every `n`-th word of the text with a random word."""
    return " ".join(
        generate_text((seed, i), 1) if i % n == n - 1 else word
        for i, word in enumerate(text.split())
    )


EDGE_CASE_ROWS: list[Row] = [
    (1, None),
    (2, ""),
    (3, " \n\t "),
    (4, "One"),
    (5, generate_text("repeated", 60)),
    (5, generate_text("repeated", 60)),
    (6, generate_text("reused id", 40)),
    (6, generate_text("other text", 40)),
    (None, generate_text("no id", 30)),
    (None, None),
    (
        -7,
        "Größe 東京タワー 😀 é \x00 ǅ İ\r\nﬁn de ligne  it's   'll <|endoftext|> 1,5!?\n\n x",
    ),
    (2**62, generate_text("very long", 60_000)),
    (9, "z" * 20_000),
]


def make_df(
    spark: SparkSession,
    rows: Iterable[Row],
    clashing: bool = False,
    id_col: str = "doc_id",
) -> DataFrame:
    rows = list(rows)
    columns = {
        id_col: pa.array([r[0] for r in rows], pa.int64()),
        "text": pa.array([r[1] for r in rows], pa.string()),
    }
    if clashing:
        extra_values = pa.array(
            [None if n % 2 else "extra" for n in range(len(rows))], pa.string()
        )
        columns |= dict.fromkeys(CONFLICTING_COLUMNS, extra_values)
    return spark.createDataFrame(pa.table(columns))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
