import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from channelmill.llm import tokens
from channelmill.llm.documents import slice_by_size
from channelmill.llm.tokens import Tokenization, vocabulary_file
from channelmill.llm.words import Words
from tests.llm.corpus import generate_text

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r.,!?'aZ1é×東😀\x00\x1c\x85\xa0 　",
    "'s",
    "'ll",
    "  ",
    "word",
    "<|endoftext|>",
]


def test_words_ignore_case_width_and_punctuation_and_preserve_positions():
    words = Words.of(["Über, ＡＢ-cd!", "", "😀東京 über ab"])
    assert words.spelled(np.arange(8)) == [
        "über",
        "ａｂ",
        "cd",
        "😀",
        "東",
        "京",
        "über",
        "ab",
    ]
    assert words.bounds().tolist() == [0, 3, 3, 8]
    assert words.hashes[:2].tolist() == words.hashes[6:].tolist()
    assert len(set(words.hashes.tolist())) == 6


def test_ngrams_do_not_cross_document_boundaries():
    positions, hashes = Words.of(["a b c", "d", "a b c d"]).ngrams(3)
    assert positions.tolist() == [0, 4, 5]
    assert hashes[0] == hashes[1] != hashes[2]


def test_slice_by_size_respects_limit_and_isolates_oversized_items():
    assert list(slice_by_size(np.array([2, 2, 9, 0, 1, 3]), 4)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 6),
    ]


@pytest.fixture(scope="module")
def encoder(tokenization):
    return tokenization.encoder()


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=30).map("".join)
        | st.text(),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, plain_ids, texts):
    ids, offsets = encoder.encode(pa.array(["sliced off", *texts])[1:])
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == [
        plain_ids(text) for text in texts
    ]


def test_words_are_reencoded_after_cache_eviction(tokenization, plain_ids, monkeypatch):
    monkeypatch.setattr(tokens, "_MAX_KNOWN_BYTES", 100)
    encoder = tokenization.encoder()
    for text in (generate_text(1, 700), generate_text(2, 30), generate_text(1, 30)):
        assert encoder.encode(pa.array([text]))[0].tolist() == plain_ids(text)


def test_other_tokenizer_types_fall_back_to_full_text_encoding(spark):
    path = vocabulary_file("word_bpe_49k.json")
    text = "Hello,  World. It's\nfine"
    ids, _ = (
        Tokenization.from_file(spark, path, end_id=49407)
        .encoder()
        .encode(pa.array([text]))
    )
    assert ids.tolist() == [
        *Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids,
        49407,
    ]
