"""Subword segmentation lattice for a batch of words, with the forward-backward algorithm in log space."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
import pyarrow as pa

from channelmill.llm.documents import sizes_to_offsets, utf8_bytes


@dataclass(frozen=True)
class PieceTrie:
    """Byte-level trie of vocabulary pieces.

    `steps` holds the sorted transitions, encoded as 256 * node + byte. Transition i leads to node i + 1, and
    node 0 is the root.
    """

    steps: np.ndarray
    piece_at: np.ndarray

    @classmethod
    def of(cls, pieces: Sequence[bytes]) -> PieceTrie:
        """Build a trie. `pieces` must be distinct and include all 256 single bytes so any text can be segmented."""
        piece_ids = {piece: piece_id for piece_id, piece in enumerate(pieces)}
        prefixes = {
            piece[:length] for piece in pieces for length in range(len(piece) + 1)
        }
        nodes = {
            prefix: node
            for node, prefix in enumerate(sorted(prefixes, key=lambda p: (len(p), p)))
        }
        transitions = [
            256 * nodes[prefix[:-1]] + prefix[-1] for prefix in nodes if prefix
        ]
        return cls(
            np.array(transitions),
            np.array([piece_ids.get(prefix, -1) for prefix in nodes], np.int32),
        )


class Lattice:
    """Segmentation lattice over non-empty words, where each piece occurrence is an edge between two byte offsets.

    A position that no edge spans is a cut point, which every path must pass through. Segments between cut points are
    independent, so the forward and backward passes process them all at once, and even very long words take few steps.
    """

    def __init__(self, trie: PieceTrie, words: pa.Array):
        data, self._word_bounds = utf8_bytes(words)
        self._owners = np.repeat(np.arange(len(words)), np.diff(self._word_bounds))
        word_ends = self._word_bounds[self._owners + 1]
        starts = np.arange(len(data))
        nodes = np.zeros(len(data), np.int64)
        edges = []
        max_ends = starts + 1
        for length in count(1):
            transition_keys = 256 * nodes + data[starts + length - 1]
            transition_indices = np.searchsorted(trie.steps, transition_keys)
            prefix_matches = np.flatnonzero(
                trie.steps.take(transition_indices, mode="clip") == transition_keys
            )
            starts = starts[prefix_matches]
            nodes = transition_indices[prefix_matches] + 1
            piece_matches = np.flatnonzero(trie.piece_at[nodes] >= 0)
            edges.append(
                (
                    starts[piece_matches],
                    starts[piece_matches] + length,
                    trie.piece_at[nodes[piece_matches]],
                )
            )
            max_ends[starts[piece_matches]] = starts[piece_matches] + length
            active = np.flatnonzero(starts + length < word_ends[starts])
            starts, nodes = starts[active], nodes[active]
            if not len(starts):
                break
        self._starts, self._ends, self._pieces = map(np.concatenate, zip(*edges))
        self._is_joint = np.append(
            True, np.maximum.accumulate(max_ends) == np.arange(1, len(data) + 1)
        )
        self._joints = np.flatnonzero(self._is_joint)
        self._stretches = (np.cumsum(self._is_joint) - 1)[self._starts]

    def log_likelihoods(self, log_weights: np.ndarray) -> np.ndarray:
        """Return each word's marginal log-likelihood, summing the product of piece weights over all segmentations."""
        log_alpha, _ = self._forward(log_weights[self._pieces])
        return np.bincount(
            self._owners[self._joints[:-1]],
            log_alpha[self._joints[1:]],
            len(self._word_bounds) - 1,
        )

    def expected_uses(
        self, log_weights: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return the expected count of each piece over all segmentations, weighted by `word_counts`."""
        edge_weights = log_weights[self._pieces]
        segment_ends = self._joints[self._stretches + 1]
        log_alpha, edge_log_alpha = self._forward(edge_weights)
        _, edge_log_beta = self._recur(
            self._ends, self._starts, segment_ends - self._starts, edge_weights
        )
        posteriors = np.exp(
            edge_log_alpha + edge_weights + edge_log_beta - log_alpha[segment_ends]
        )
        return np.bincount(
            self._pieces,
            posteriors * word_counts[self._owners[self._starts]],
            len(log_weights),
        )

    def _forward(self, edge_weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return self._recur(
            self._starts,
            self._ends,
            self._ends - self._joints[self._stretches],
            edge_weights,
        )

    def _recur(
        self,
        sources: np.ndarray,
        targets: np.ndarray,
        distances: np.ndarray,
        edge_weights: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the log of the total path weight from a cut point to each position and to each edge's source."""
        log_totals = np.append(np.full(len(self._is_joint), -np.inf), 0.0)
        sources = np.where(self._is_joint[sources], len(log_totals) - 1, sources)
        order = np.argsort(
            distances.astype(np.min_scalar_type(distances.max(initial=0))),
            kind="stable",
        )
        for start, stop in pairwise(sizes_to_offsets(np.bincount(distances)).tolist()):
            edges = order[start:stop]
            np.logaddexp.at(
                log_totals,
                targets[edges],
                log_totals[sources[edges]] + edge_weights[edges],
            )
        return log_totals, log_totals[sources]
