"""Vectorized forward-backward algorithm over all subword segmentations of a batch of words."""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc


class PieceTrie:
    """A trie of vocabulary pieces. Every single byte is a piece, so any word can be segmented."""

    def __init__(self, pieces: Sequence[bytes]):
        self.pieces = sorted({*pieces, *(bytes([byte]) for byte in range(256))} - {b""})
        prefixes = sorted(
            {piece[:end] for piece in self.pieces for end in range(len(piece) + 1)}
        )
        node_by_prefix = {prefix: node for node, prefix in enumerate(prefixes)}
        # Nodes are indexed by parent and last byte. The root, node 0, has neither.
        self.steps = pd.Index(
            [
                -1,
                *(
                    node_by_prefix[prefix[:-1]] * 256 + prefix[-1]
                    for prefix in prefixes[1:]
                ),
            ]
        )
        self.piece_at = np.full(len(node_by_prefix), -1, np.int32)
        self.piece_at[[node_by_prefix[piece] for piece in self.pieces]] = range(
            len(self.pieces)
        )


class Lattice:
    """A segmentation lattice in which each piece occurrence is an edge between two byte positions.

    Each word is prefixed with a space to match the vocabulary.
    """

    def __init__(self, words: pa.Array, trie: PieceTrie):
        lengths = pc.binary_length(words).to_numpy().astype(np.int64) + 1
        self.last = np.cumsum(lengths + 1) - 1
        self.first = self.last - lengths
        self.word_at = np.repeat(np.arange(len(words), dtype=np.int32), lengths + 1)
        data = np.frombuffer(
            "".join(f" {word} " for word in words.to_pylist()).encode(), np.uint8
        )
        in_word = np.ones(len(data), bool)
        in_word[self.last] = False

        edges = []
        starts = ends = np.flatnonzero(in_word).astype(np.int32)
        nodes = np.zeros(len(starts), np.int64)
        while len(starts):
            nodes = trie.steps.get_indexer(nodes * 256 + data[ends])
            ends = ends + 1
            pieces = np.where(nodes > 0, trie.piece_at[nodes], -1)
            matched = np.flatnonzero(pieces >= 0)
            edges.append((starts[matched], ends[matched], pieces[matched]))
            active = np.flatnonzero((nodes > 0) & in_word[ends])
            starts = starts[active]
            ends = ends[active]
            nodes = nodes[active]
        self.starts, self.ends, self.pieces = map(np.concatenate, zip(*edges))
        self._forward = _LatticeTraversal(self, self.starts, self.ends, self.first)

    def log_likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return each word's log-likelihood, marginalized over all its segmentations."""
        return self._forward.sums(log_probabilities)[self.last]

    def expected_counts(
        self, log_probabilities: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """Return the expected count of each piece, given the word frequencies in `weights`."""
        forward = self._forward.sums(log_probabilities)
        backward = _LatticeTraversal(self, self.ends, self.starts, self.last).sums(
            log_probabilities
        )
        word_ids = self.word_at[self.starts]
        edge_log_probs = (
            forward[self.starts] + log_probabilities[self.pieces] + backward[self.ends]
        )
        posteriors = np.exp(edge_log_probs - forward[self.last][word_ids])
        return np.bincount(
            self.pieces, posteriors * weights[word_ids], len(log_probabilities)
        )


class _LatticeTraversal:
    """Lattice edges in topological order, by their target's distance from each word's `origin`."""

    def __init__(
        self,
        lattice: Lattice,
        sources: np.ndarray,
        targets: np.ndarray,
        origin: np.ndarray,
    ):
        self.size = len(lattice.word_at)
        distance = np.abs(np.arange(self.size) - origin[lattice.word_at])
        order = np.argsort(distance[targets] * self.size + targets, kind="stable")
        self.sources = sources[order]
        self.pieces = lattice.pieces[order]
        targets = targets[order]
        # Edges into `places[n]` start at `bounds[n]`; each step computes all positions at one distance.
        self.bounds = np.flatnonzero(np.diff(targets, prepend=-1, append=-1))
        self.places = targets[self.bounds[:-1]]
        self.steps = np.flatnonzero(
            np.diff(distance[self.places], prepend=-1, append=-1)
        )

    def sums(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return the log of the total probability of all paths from the origin to each position."""
        log_sums = np.zeros(self.size)
        for low, high in pairwise(self.steps):
            edges = slice(self.bounds[low], self.bounds[high])
            path_log_probs = (
                log_sums[self.sources[edges]] + log_probabilities[self.pieces[edges]]
            )
            group_offsets = self.bounds[low:high] - edges.start
            log_sums[self.places[low:high]] = np.logaddexp.reduceat(
                path_log_probs, group_offsets
            )
        return log_sums
