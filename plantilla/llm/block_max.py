"""Exact nearest neighbour search by inner product, using a block-max inverted index (Ding and Suel, 2011).

The short posting lists of rare terms are always scanned. The long lists of common terms are split into *blocks* of
examples, each storing the maximum weight of every term. These maxima bound a block's contribution, so a block is scored
only for queries whose ``k``-th best score it could reach. Similar examples share a block, which keeps the bounds tight.
Queries are batched, so scoring a block takes a single matrix multiplication.
"""

from typing import NamedTuple

import numpy as np

from plantilla.llm.ragged import Ragged, concat_ranges

_COMMON_TERM_DIVISOR = 32
_MAX_COMMON_TERMS = 1024
_QUERY_BATCH_SIZE = 256
_INITIAL_BLOCKS = 3
_POWER_ITERATIONS = 8
# Allows for floating-point rounding error in the upper bounds.
_TOLERANCE_FACTOR = 1 + 1e-5


class BlockMaxIndex(NamedTuple):
    """Block-max inverted index. ``slots`` maps each slot to its example, with ``blocks.shape[2]`` slots per block.

    ``common`` maps each common term to its row in ``blocks`` and its column in ``maxima``. ``lengths`` holds the
    maximum norm of the common-term vectors in each block. The remaining terms are stored as (slot, weight) postings.
    """

    slots: np.ndarray
    common: np.ndarray
    blocks: np.ndarray
    maxima: np.ndarray
    lengths: np.ndarray
    term_postings: np.ndarray
    posting_slot: np.ndarray
    posting_weight: np.ndarray

    @classmethod
    def build(
        cls, terms: Ragged, weights: np.ndarray, n_terms: int, block_size: int = 128
    ) -> "BlockMaxIndex":
        """Index one example per row of ``terms``. ``weights`` must be positive and aligned with ``terms.values``."""
        n_blocks = max(1, -(-terms.n_rows // block_size))
        row_ids = terms.owners()
        doc_freqs = np.bincount(terms.values, minlength=n_terms)
        top_terms = np.argsort(-doc_freqs, kind="stable")[:_MAX_COMMON_TERMS]
        top_terms = top_terms[
            doc_freqs[top_terms] * _COMMON_TERM_DIVISOR > terms.n_rows
        ]
        common_index = np.full(n_terms, -1, np.int32)
        common_index[top_terms] = np.arange(len(top_terms))

        is_common = common_index[terms.values] >= 0
        dense = np.zeros((n_blocks * block_size, len(top_terms)), weights.dtype)
        dense[row_ids[is_common], common_index[terms.values[is_common]]] = weights[
            is_common
        ]
        slots = _order_by_similarity(dense, np.arange(len(dense)), block_size)
        blocks = (
            dense[slots]
            .reshape(n_blocks, block_size, len(top_terms))
            .transpose(0, 2, 1)
            .copy()
        )

        rare_idx = np.flatnonzero(~is_common)
        rare_idx = rare_idx[np.argsort(terms.values[rare_idx], kind="stable")]
        starts = np.searchsorted(terms.values[rare_idx], np.arange(n_terms + 1))
        bounds = blocks.max(axis=2), np.linalg.norm(blocks, axis=1).max(axis=1)
        return cls(
            slots,
            common_index,
            blocks,
            *bounds,
            starts,
            np.argsort(slots)[row_ids[rare_idx]],
            weights[rare_idx]
        )

    def nearest(
        self, terms: Ragged, weights: np.ndarray, k: int
    ) -> tuple[Ragged, np.ndarray]:
        """Return each query's top ``k`` examples with positive scores, and those scores. Earlier examples win ties."""
        results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        for start in range(0, terms.n_rows, _QUERY_BATCH_SIZE):
            offsets = terms.offsets[start : start + _QUERY_BATCH_SIZE + 1]
            batch_slice = slice(offsets[0], offsets[-1])
            scores, _ = self.products(
                Ragged(terms.values[batch_slice], offsets - offsets[0]),
                weights[batch_slice],
                k,
            )
            query, slot = np.nonzero(
                scores >= np.maximum(_kth_highest(scores, k), np.finfo(float).tiny)
            )
            order = np.lexsort((self.slots[slot], -scores[query, slot], query))
            top_k = order[np.arange(len(order)) - np.searchsorted(query, query) < k]
            results.append(
                (
                    start + query[top_k],
                    self.slots[slot[top_k]],
                    scores[query[top_k], slot[top_k]],
                )
            )
        queries, examples, scores = map(np.concatenate, zip(*results))
        return Ragged.of_owners(examples, queries, terms.n_rows), scores

    def products(
        self, terms: Ragged, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return query-by-slot inner products, exact where they could be in the top ``k``, and a mask of scored blocks."""
        (n_blocks, n_common, block_size), row_ids = self.blocks.shape, terms.owners()
        weights = weights.astype(float)
        starts = self.term_postings[terms.values]
        sizes = self.term_postings[terms.values + 1] - starts
        postings = concat_ranges(starts, sizes)
        flat_idx = (row_ids * len(self.slots)).repeat(sizes) + self.posting_slot[
            postings
        ]
        contributions = weights.repeat(sizes) * self.posting_weight[postings]
        scores = np.bincount(
            flat_idx, contributions, terms.n_rows * len(self.slots)
        ).astype(float, copy=False)
        scores, block_scores = scores.reshape(terms.n_rows, -1), scores.reshape(
            terms.n_rows, n_blocks, block_size
        )

        is_common = self.common[terms.values] >= 0
        queries = np.zeros((terms.n_rows, n_common))
        queries[row_ids[is_common], self.common[terms.values[is_common]]] = weights[
            is_common
        ]
        max_gain = np.minimum(
            queries @ self.maxima.T,
            np.outer(np.linalg.norm(queries, axis=1), self.lengths),
        )
        bounds = block_scores.max(axis=2) + max_gain * _TOLERANCE_FACTOR

        def score_blocks(mask: np.ndarray) -> np.ndarray:
            for block in np.flatnonzero(mask.any(axis=0)):
                query_idx = np.flatnonzero(mask[:, block])
                block_scores[query_idx, block] += (
                    queries[query_idx] @ self.blocks[block]
                )
            return mask

        initial_mask = score_blocks(
            (max_gain > 0) & (bounds >= _kth_highest(bounds, _INITIAL_BLOCKS))
        )
        return scores, initial_mask | score_blocks(
            (max_gain > 0) & (bounds >= _kth_highest(scores, k)) & ~initial_mask
        )


def _kth_highest(values: np.ndarray, k: int) -> np.ndarray:
    """Return each row's ``k``-th highest value, or its minimum if it has fewer values, as a column vector."""
    index = max(values.shape[1] - k, 0)
    return np.partition(values, index, axis=1)[:, index, None]


def _order_by_similarity(
    vectors: np.ndarray, row_ids: np.ndarray, block_size: int
) -> np.ndarray:
    """Order ``row_ids`` by recursively bisecting them along the first principal component of their vectors."""
    if len(row_ids) <= block_size:
        return row_ids
    centred = vectors[row_ids] - vectors[row_ids].mean(axis=0)
    direction = centred[np.einsum("ij,ij->i", centred, centred).argmax()]
    for _ in range(_POWER_ITERATIONS):
        direction = centred @ direction @ centred
        direction /= np.linalg.norm(direction) or 1
    halves = np.split(
        row_ids[np.argsort(centred @ direction, kind="stable")],
        [len(row_ids) // block_size // 2 * block_size],
    )
    return np.concatenate(
        [_order_by_similarity(vectors, half, block_size) for half in halves]
    )
