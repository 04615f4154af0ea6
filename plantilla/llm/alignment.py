"""Vectorized banded edit distance between pairs of word sequences, and a cheaper lower bound on it."""

import numpy as np

from plantilla.llm.batches import find_run_starts
from plantilla.llm.ragged import Ragged

_UNREACHABLE = -(1 << 30)
_MAX_COMPARED_WORDS = 1 << 20


def edit_distances(left: Ragged, right: Ragged, limits: np.ndarray) -> np.ndarray:
    """Return the row-wise Levenshtein distance between ``left`` and ``right``, or -1 where it exceeds the row's limit.

    Uses Ukkonen's diagonal method: after ``d`` edits, only the furthest point reached on each of the ``2d + 1``
    diagonals around the main one matters. The band therefore grows with the distance, and memory with the band.
    """
    distances = np.full(left.n_rows, -1)
    pairs = np.flatnonzero(np.abs(left.lengths - right.lengths) <= limits)
    left_lengths, right_lengths, limits = (
        values.astype(np.int32) for values in (left.lengths, right.lengths, limits)
    )
    frontier = np.zeros((len(pairs), 1), np.int32)
    edits = 0
    while len(pairs):
        n = left_lengths[pairs, None]
        m = right_lengths[pairs, None]
        diagonals = np.arange(-edits, edits + 1, dtype=np.int32)
        ends = np.minimum(n, m - diagonals)
        frontier = np.minimum(frontier, ends)
        # Prune diagonals that are too far from the final diagonal to reach it within the remaining edits.
        in_band = (ends >= np.maximum(0, -diagonals)) & (
            np.abs(m - n - diagonals) <= limits[pairs, None] - edits
        )
        frontier[~in_band] = _UNREACHABLE
        row, column = np.nonzero((frontier >= 0) & (frontier < ends))
        positions = frontier[row, column]
        frontier[row, column] += _common_prefix_lengths(
            left.values,
            right.values,
            left.offsets[pairs[row]] + positions,
            right.offsets[pairs[row]] + positions + diagonals[column],
            ends[row, column] - positions,
        )
        is_aligned = ((frontier == n) & (diagonals == m - n)).any(axis=1)
        distances[pairs[is_aligned]] = edits
        is_active = ~is_aligned & (limits[pairs] > edits)
        pairs = pairs[is_active]
        padded = np.full((is_active.sum(), len(diagonals) + 4), _UNREACHABLE, np.int32)
        padded[:, 2:-2] = frontier[is_active]
        frontier = np.maximum(
            np.maximum(padded[:, 1:-1], padded[:, 2:]) + 1, padded[:, :-2]
        )
        edits += 1
    return distances


def edit_distance_lower_bounds(left: Ragged, right: Ragged) -> np.ndarray:
    """Return a lower bound on each edit distance: one edit removes at most one surplus word from each side."""
    packed = [
        side.owners() << 33 | side.values.astype(np.int64) << 1 | bit
        for bit, side in enumerate((left, right))
    ]
    keys = np.sort(np.concatenate(packed))
    run_starts = find_run_starts(keys >> 1)
    surplus = np.bincount(
        keys[run_starts] >> 33,
        np.abs(np.add.reduceat((keys & 1) * 2 - 1, run_starts)),
        left.n_rows,
    )
    return (surplus + np.abs(left.lengths - right.lengths)) // 2


def _common_prefix_lengths(
    a: np.ndarray,
    b: np.ndarray,
    a_starts: np.ndarray,
    b_starts: np.ndarray,
    max_lengths: np.ndarray,
) -> np.ndarray:
    """Return the common prefix length at each pair of starts, up to ``max_lengths``. Strides grow as values match."""
    lengths = (a[a_starts] == b[b_starts]).astype(np.int64)
    active, stride = np.flatnonzero(lengths), 1
    while len(active):
        stride = max(1, min(8 * stride, _MAX_COMPARED_WORDS // len(active)))
        offsets = lengths[active, None] + np.arange(stride)
        matches = a.take(a_starts[active, None] + offsets, mode="clip") == b.take(
            b_starts[active, None] + offsets, mode="clip"
        )
        matches &= offsets < max_lengths[active, None]
        all_match = matches.all(axis=1)
        lengths[active] += np.where(all_match, stride, matches.argmin(axis=1))
        active = active[all_match]
    return lengths
