"""Tokenize texts with a `tokenizers` file, caching the token ids of each distinct word per worker."""

from __future__ import annotations

import json
import os
import string
from dataclasses import dataclass
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from channelmill.llm.documents import to_binary_array, sizes_to_offsets, utf8_bytes

# Bytes of text to encode per batch.
TOKENIZE_BATCH_BYTES = 2**22

_MAX_KNOWN_BYTES = 2**25
_CHUNKS_PER_TEXT, _TEXTS_PER_CALL = 64, 8
_PUNCTUATION = ".,;:!?"


def vocabulary_file(name: str) -> str:
    """Return the path of `name` in the directory set by the TOKENIZER_DIR environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class Tokenization:
    """A broadcast tokenizer definition and the end-of-document token id."""

    shared: Broadcast
    end_id: int

    @classmethod
    def from_file(cls, spark: SparkSession, path: str, end_id: int = 0) -> Tokenization:
        return cls(
            spark.sparkContext.broadcast({"definition": Path(path).read_text("utf-8")}),
            end_id,
        )

    def encoder(self) -> Encoder:
        """Return this worker's encoder, stored in its copy of the broadcast so the word cache persists across tasks."""
        worker_state = self.shared.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = Encoder(worker_state["definition"], self.end_id)
        return worker_state["encoder"]


class Encoder:
    """Produces the same ids as `Tokenizer.encode(text, add_special_tokens=False)`, followed by `end_id`.

    A byte-level tokenizer never merges across word boundaries, so texts are split at those boundaries and only
    uncached chunks are tokenized. Other tokenizers bypass the cache and receive the full texts.
    """

    def __init__(self, definition: str, end_id: int):
        self._tokenizer = Tokenizer.from_str(definition)
        self._end_id = end_id
        self._by_words = _respects_word_boundaries(json.loads(definition))
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._chunks = pa.array([], pa.binary())
        self._ids = pa.array([], pa.large_list(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if self._by_words:
            ids, offsets = self._encode_by_words(texts)
        else:
            encoded = [
                self._tokenizer.encode(text, add_special_tokens=False).ids
                for text in texts.to_pylist()
            ]
            id_lists = pa.array(encoded, pa.large_list(pa.uint32()))
            ids = id_lists.flatten().to_numpy()
            offsets = id_lists.offsets.to_numpy()
        return np.insert(ids, offsets[1:], self._end_id).astype(
            "<u4", copy=False
        ), offsets + np.arange(len(offsets))

    def _encode_by_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = utf8_bytes(texts)
        is_boundary = _find_word_boundaries(data)
        is_boundary[text_offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        chunks = to_binary_array(data, chunk_offsets).dictionary_encode()
        if self._chunks.nbytes > _MAX_KNOWN_BYTES:
            # Evict the newer half of the cache, since words seen earlier tend to be more frequent.
            self._chunks, self._ids = (
                cached[: len(cached) // 2] for cached in (self._chunks, self._ids)
            )
        dictionary_idx = pc.index_in(self._chunks, chunks.dictionary)
        cache_idx = np.full(len(chunks.dictionary), -1)
        cache_idx[dictionary_idx.drop_null().to_numpy()] = pc.indices_nonzero(
            dictionary_idx.is_valid()
        ).to_numpy()
        cache_misses = np.flatnonzero(cache_idx < 0)
        cache_idx[cache_misses] = len(self._chunks) + np.arange(len(cache_misses))
        self._learn(chunks.dictionary.take(cache_misses))
        id_lists = self._ids.take(cache_idx[chunks.indices.to_numpy()])
        return (
            id_lists.flatten().to_numpy(),
            id_lists.offsets.to_numpy()[np.searchsorted(chunk_offsets, text_offsets)],
        )

    def _learn(self, chunks: pa.Array) -> None:
        # The tokenizer is fastest on a few dozen words at a time, so concatenate chunks that meet at a word boundary.
        data, chunk_offsets = utf8_bytes(chunks)
        split_offsets = chunk_offsets[
            ~_find_word_boundaries(data)[chunk_offsets]
            | (np.arange(len(chunk_offsets)) % _CHUNKS_PER_TEXT == 0)
        ]
        texts = to_binary_array(data, split_offsets).cast(pa.string()).to_pylist()
        batches = (
            [texts[start : start + _TEXTS_PER_CALL]]
            for start in range(0, len(texts), _TEXTS_PER_CALL)
        )
        encode = partial(
            self._tokenizer.encode_batch_fast,
            is_pretokenized=True,
            add_special_tokens=False,
        )
        ids = np.fromiter(
            chain.from_iterable(encode(batch)[0].ids for batch in batches), np.uint32
        )
        token_offsets = np.searchsorted(
            sizes_to_offsets(self._token_bytes[ids]), chunk_offsets
        )
        self._chunks = pa.concat_arrays([self._chunks, chunks])
        self._ids = pa.concat_arrays(
            [self._ids, pa.LargeListArray.from_arrays(token_offsets, ids)]
        )


def _respects_word_boundaries(definition: dict) -> bool:
    """Check for plain byte-level BPE, whose tokens reproduce the text and never cross `_find_word_boundaries`."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    safe_chars = set(string.ascii_letters + string.digits + "<|>_/[]")
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (definition["normalizer"] or pre_tokenizer["add_prefix_space"])
        and not (definition["truncation"] or definition["padding"])
        and "merges" in model
        and not any(
            model.get(key)
            for key in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and all(
            set(t["content"]) <= safe_chars and not (t["lstrip"] or t["rstrip"])
            for t in definition["added_tokens"]
        )
    )


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 byte offsets where a byte-level tokenizer is guaranteed to start a new token."""

    def is_any_of(characters: str) -> np.ndarray:
        return np.frombuffer(
            data.tobytes().translate(bytes(chr(n) in characters for n in range(256))),
            bool,
        )

    # Two-byte characters with a lead byte of 0xC3 or above are never whitespace.
    after_non_space = ((data > 0x20) & (data < 0x7F))[1:-1] | (
        (data >= 0xC3) & (data <= 0xDF)
    )[:-2]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[2:-1] = (
        after_non_space & is_any_of(" \n")[2:]
        | is_any_of(string.ascii_letters)[1:-1] & is_any_of(_PUNCTUATION)[2:]
    )
    return is_boundary
