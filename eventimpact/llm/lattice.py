"""Compute word probabilities under a unigram subword model, marginalized over all segmentations.

Lattices for a batch of words are processed together, one byte position at a time, in log space.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from eventimpact.llm.batches import flatten_bytes

_ROOT = 1


class _Edges(NamedTuple):
    """Pieces that end at the same byte position in their words, with their source and target nodes."""

    words: np.ndarray
    pieces: np.ndarray
    sources: np.ndarray
    targets: np.ndarray


class Lattice:
    """Segments space-prefixed words into ``pieces``, which must include every single byte."""

    def __init__(self, pieces: Sequence[bytes], log_probabilities: np.ndarray):
        self._log_probabilities = log_probabilities
        prefixes = dict.fromkeys(
            piece[:end] for piece in pieces for end in range(len(piece) + 1)
        )
        trie_nodes = {prefix: node for node, prefix in enumerate(prefixes, _ROOT)}
        self._branches = np.array(
            [
                trie_nodes[prefix[:-1]] * 256 + prefix[-1]
                for prefix in trie_nodes
                if prefix
            ]
        )
        self._piece_at = np.full(_ROOT + len(trie_nodes), -1)
        self._piece_at[[trie_nodes[piece] for piece in pieces]] = np.arange(len(pieces))
        self._children: np.ndarray | None = None

    def log_likelihoods(self, words: pa.Array) -> np.ndarray:
        """Return the natural log of each word's marginal probability."""
        data, offsets = _to_padded_bytes(words)
        return self._forward(self._edges(data, offsets), offsets)[offsets[1:] - 1]

    def expected_counts(self, words: pa.Array, word_counts: np.ndarray) -> np.ndarray:
        """Compute expected piece counts, weighted by ``word_counts``, using the forward-backward algorithm."""
        data, offsets = _to_padded_bytes(words)
        edge_batches = list(self._edges(data, offsets))
        forward = self._forward(edge_batches, offsets)
        node_counts = np.zeros(len(data))
        node_counts[offsets[1:] - 1] = word_counts
        piece_counts = np.zeros(len(self._log_probabilities))
        for _, pieces, sources, targets in reversed(edge_batches):
            edge_counts = node_counts[targets] * np.exp(
                forward[sources] + self._log_probabilities[pieces] - forward[targets]
            )
            np.add.at(node_counts, sources, edge_counts)
            np.add.at(piece_counts, pieces, edge_counts)
        return piece_counts

    def _forward(
        self, edge_batches: Iterator[_Edges] | list[_Edges], offsets: np.ndarray
    ) -> np.ndarray:
        """Compute each node's forward log-probability over all paths from the start of its word."""
        forward = np.zeros(offsets[-1])
        for word_ids, pieces, sources, targets in edge_batches:
            path_scores = forward[sources] + self._log_probabilities[pieces]
            max_scores = np.full(word_ids.max() + 1, -np.inf)
            np.maximum.at(max_scores, word_ids, path_scores)
            forward[targets] = (
                max_scores
                + np.log(
                    np.bincount(word_ids, np.exp(path_scores - max_scores[word_ids]))
                )
            )[word_ids]
        return forward

    def _edges(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[_Edges]:
        """Yield edges by traversing the piece trie from every byte. Word IDs are assigned by descending length."""
        if self._children is None:
            # Build the transition table in the task, since it is much larger than the serialized branches.
            self._children = np.zeros(256 * len(self._piece_at), np.int32)
            self._children[self._branches] = np.arange(_ROOT + 1, len(self._piece_at))
        lengths = np.diff(offsets) - 1
        word_starts = offsets[np.argsort(-lengths, kind="stable")]
        active_word_counts = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        word_ids = sources = trie_nodes = np.empty(0, np.int64)
        for position, n_words in enumerate(active_word_counts.tolist()):
            active = np.flatnonzero((trie_nodes > 0) & (word_ids < n_words))
            byte_indices = word_starts[:n_words] + position
            word_ids = np.concatenate([word_ids[active], np.arange(n_words)])
            sources = np.concatenate([sources[active], byte_indices])
            trie_nodes = self._children[
                np.concatenate([trie_nodes[active], np.full(n_words, _ROOT)]) * 256
                + data[byte_indices][word_ids]
            ]
            pieces = self._piece_at[trie_nodes]
            matches = np.flatnonzero(pieces >= 0)
            yield _Edges(
                word_ids[matches],
                pieces[matches],
                sources[matches],
                byte_indices[word_ids[matches]] + 1,
            )


def _to_padded_bytes(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Pad each word with a space on both sides. Nodes precede bytes, so the trailing space provides the final node."""
    return flatten_bytes(
        pc.binary_join_element_wise(" ", words.cast(pa.string()), " ", "")
    )
