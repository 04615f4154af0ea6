"""Subword segmentation lattices and the forward-backward algorithm over their paths."""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pandas as pd

from plantilla.llm.batches import find_run_starts
from plantilla.llm.ragged import Ragged


class PieceTrie:
    """A byte-level trie of subword pieces, with vectorised matching from every position of a text."""

    def __init__(self, pieces: Sequence[bytes]):
        children, piece_by_node = {}, {}
        for piece_id, piece in enumerate(pieces):
            node = 0
            for byte in piece:
                node = children.setdefault(node << 8 | byte, len(children) + 1)
            piece_by_node[node] = piece_id
        self.n_pieces = len(pieces)
        self._steps = pd.Index(np.fromiter(children, np.int64))
        self._piece_of = np.array(
            [piece_by_node.get(node, -1) for node in range(len(children) + 1)]
        )

    def matches(self, words: Ragged) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start offset, length and id of every piece that occurs within a row of bytes."""
        remaining_bytes = np.repeat(words.offsets[1:], words.lengths) - np.arange(
            len(words.values)
        )
        starts = np.arange(len(remaining_bytes))
        nodes = np.zeros(len(remaining_bytes), np.int64)
        results = []
        while len(starts) or not results:
            length = len(results) + 1
            nodes = (
                self._steps.get_indexer(nodes << 8 | words.values[starts + length - 1])
                + 1
            )
            piece_ids = np.where(nodes > 0, self._piece_of[nodes], -1)
            match_idx = np.flatnonzero(piece_ids >= 0)
            results.append(
                (
                    starts[match_idx],
                    np.full(len(match_idx), length),
                    piece_ids[match_idx],
                )
            )
            can_extend = (nodes > 0) & (remaining_bytes[starts] > length)
            starts = starts[can_extend]
            nodes = nodes[can_extend]
        return tuple(map(np.concatenate, zip(*results)))


class Lattice:
    """A segmentation lattice with a node at every byte boundary of each word and an edge for every matching piece."""

    def __init__(self, words: Ragged, trie: PieceTrie):
        starts, lengths, self._piece = trie.matches(words)
        self._n_pieces = trie.n_pieces
        self._word = words.owners()[starts]
        self._first = words.offsets[:-1] + np.arange(words.n_rows)
        self._last = self._first + words.lengths
        self._source = starts + self._word
        self._target = self._source + lengths
        self._n_nodes = len(words.values) + words.n_rows

    def log_likelihoods(self, scores: np.ndarray) -> np.ndarray:
        """Return each word's marginal log likelihood over all segmentations. Input and output are natural logs."""
        return self._sweep(self._first, self._source, self._target, scores)[self._last]

    def expected_counts(
        self, scores: np.ndarray, frequencies: np.ndarray
    ) -> np.ndarray:
        """Return the expected count of each piece, weighted by word frequency."""
        forward = self._sweep(self._first, self._source, self._target, scores)
        backward = self._sweep(self._last, self._target, self._source, scores)
        log_posteriors = (
            forward[self._source]
            + scores[self._piece]
            + backward[self._target]
            - forward[self._last][self._word]
        )
        return np.bincount(
            self._piece,
            np.exp(log_posteriors) * frequencies[self._word],
            self._n_pieces,
        )

    def _sweep(
        self,
        start_nodes: np.ndarray,
        source: np.ndarray,
        target: np.ndarray,
        scores: np.ndarray,
    ) -> np.ndarray:
        """For each node, return the log of the total probability of all paths from its word's start node.

        Edges whose source nodes have the same depth are processed as one batch. Targets are unique within a batch.
        """
        depth = np.abs(source - start_nodes[self._word])
        order = np.argsort(
            depth.astype(np.min_scalar_type(depth.max(initial=0))), kind="stable"
        )
        source = source[order]
        target = target[order]
        weight = scores[self._piece[order]]
        log_probs = np.full(self._n_nodes, -np.inf)
        log_probs[start_nodes] = 0.0
        for start, end in pairwise([*find_run_starts(depth[order]), len(order)]):
            batch_targets = target[start:end]
            log_probs[batch_targets] = np.logaddexp(
                log_probs[batch_targets],
                log_probs[source[start:end]] + weight[start:end],
            )
        return log_probs
