"""Vectorised tokenisation of texts into normalised words, stored as 64-bit hashes with their original offsets.

A word is a run of letters, digits and combining marks, compared ignoring case and width. Punctuation and whitespace
are only separators. In scripts written without spaces, each character is a word.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from channelmill.llm.documents import sizes_to_offsets, slice_by_size

_UNICODE_PLANE_SIZE = 0x10000
# Thai and Lao, kana, CJK ideographs, and a sentinel for all code points beyond the Basic Multilingual Plane.
_UNSPACED_SCRIPT_RANGES = [
    (0x0E00, 0x0EFF),
    (0x3040, 0x30FF),
    (0x3400, 0x9FFF),
    (_UNICODE_PLANE_SIZE, _UNICODE_PLANE_SIZE),
]
_SEPARATES, _JOINS, _STANDS_ALONE = range(3)
_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BATCH_SIZE = 2**16


def _character_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables of each code point's tokenisation role and the delta that normalises it."""
    characters = [chr(code) for code in range(_UNICODE_PLANE_SIZE + 1)]
    roles = np.array(
        [
            _JOINS if unicodedata.category(c)[0] in "LNM" else _SEPARATES
            for c in characters
        ],
        np.uint8,
    )
    for first, last in _UNSPACED_SCRIPT_RANGES:
        roles[first : last + 1] *= _STANDS_ALONE
    casefolded = (unicodedata.normalize("NFKC", c).casefold() for c in characters)
    return roles, np.array(
        [ord(c) - code if len(c) == 1 else 0 for code, c in enumerate(casefolded)],
        np.int32,
    )


_ROLES, _SHIFTS = _character_tables()


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def _hash_words(
    code_points: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Hash words using polynomial prefix hashes, with one subtraction and one multiplication per word."""
    powers = np.cumprod(np.broadcast_to(np.uint64(_HASH_BASE), len(code_points)))
    normalised = (code_points + _SHIFTS.take(code_points, mode="clip")).view(np.uint32)
    prefix_hashes = np.cumulative_sum(powers * normalised, include_initial=True)
    inverse_powers = powers[len(code_points) - 1 - starts] * np.uint64(
        pow(_HASH_BASE, -len(code_points), 2**64)
    )
    return mix64((prefix_hashes[ends] - prefix_hashes[starts]) * inverse_powers)


@dataclass(frozen=True)
class Words:
    """A tokenised batch of texts. Offsets are code point indices into `joined`, where a newline follows each text."""

    joined: str
    text_starts: np.ndarray
    line_ends: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str]) -> Words:
        joined = "\n".join([*texts, ""])
        code_points = np.frombuffer(joined.encode("utf-32-le"), np.int32)
        roles = _ROLES.take(code_points, mode="clip")
        continues_word = (roles == _JOINS) & (np.roll(roles, 1) == _JOINS)
        starts = np.flatnonzero((roles != _SEPARATES) & ~continues_word)
        ends = np.flatnonzero((roles != _SEPARATES) & ~np.roll(continues_word, -1)) + 1
        hashes = np.zeros(len(starts), np.uint64)
        for span in slice_by_size(np.diff(ends, prepend=0), _HASH_BATCH_SIZE):
            start = starts[span.start]
            end = ends[span.stop - 1]
            hashes[span] = _hash_words(
                code_points[start:end], starts[span] - start, ends[span] - start
            )
        return cls(
            joined,
            sizes_to_offsets([len(t) + 1 for t in texts]),
            np.flatnonzero(code_points == 10),
            starts,
            ends,
            hashes,
        )

    def bounds(self) -> np.ndarray:
        """Return the number of words before each text, followed by the total word count."""
        return np.searchsorted(self.starts, self.text_starts)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.text_starts) - 1), np.diff(self.bounds()))

    def spelled(self, positions: np.ndarray) -> list[str]:
        """Return the lowercased words at the given word positions."""
        return [
            self.joined[a:b].lower()
            for a, b in zip(
                self.starts[positions].tolist(), self.ends[positions].tolist()
            )
        ]

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the starting word position and hash of every n-gram that lies within a single text."""
        text_ids = self.owners()
        count = max(len(self.hashes) - n + 1, 0)
        hashes = np.zeros(count, np.uint64)
        for offset in range(n):
            hashes = (
                hashes * np.uint64(_HASH_BASE) + self.hashes[offset : offset + count]
            )
        positions = np.flatnonzero(text_ids[:count] == text_ids[n - 1 : n - 1 + count])
        return positions, mix64(hashes[positions])
