"""Ragged arrays: variable-length rows stored in one flat array so NumPy can vectorize across documents."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_PAIR_BATCH_SIZE = 1 << 15


class Ragged(NamedTuple):
    """A ragged array in which row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> "Ragged":
        return cls(values, np.concatenate(([0], np.cumsum(lengths, dtype=np.int64))))

    @classmethod
    def of_owners(
        cls, values: np.ndarray, row_ids: np.ndarray, n_rows: int
    ) -> "Ragged":
        """Build a ragged array from the row index of each value. ``row_ids`` must be in ascending order."""
        return cls(values, np.searchsorted(row_ids, np.arange(n_rows + 1)))

    @classmethod
    def from_bytes(
        cls, column: pa.Array | pa.ChunkedArray, dtype: np.dtype | type | str = np.uint8
    ) -> "Ragged":
        """View a string or binary column as a ragged array. Nulls become empty rows."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            column.offset : column.offset + len(column) + 1
        ]
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def from_lists(cls, column: pa.Array) -> "Ragged":
        """Build a ragged array from a column of numeric lists. Nulls become empty rows."""
        return cls.of_lengths(
            column.flatten().to_numpy(), column.value_lengths().fill_null(0).to_numpy()
        )

    @property
    def n_rows(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(self.n_rows), self.lengths)

    def row(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def rows(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    def take(self, indices: np.ndarray) -> "Ragged":
        lengths = self.lengths[indices]
        return Ragged.of_lengths(
            self.values[concat_ranges(self.offsets[indices], lengths)], lengths
        )

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter the values of each row by ``mask``, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` by row. They must be aligned with ``self.values``."""
        return np.bincount(self.owners(), values, self.n_rows)

    def to_bytes(self) -> pa.Array:
        values = np.ascontiguousarray(self.values)
        buffers = [
            None,
            *map(
                pa.py_buffer,
                (
                    self.offsets.astype(np.int64) * values.itemsize,
                    values.view(np.uint8),
                ),
            ),
        ]
        return pa.Array.from_buffers(pa.large_binary(), self.n_rows, buffers)

    def to_lists(self) -> pa.Array:
        return pa.LargeListArray.from_arrays(self.offsets, self.values)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray, step: int = 1) -> np.ndarray:
    """Concatenate ranges, where range ``i`` starts at ``starts[i]`` and has ``lengths[i]`` values ``step`` apart."""
    ends = np.cumsum(lengths, dtype=np.int64)
    return (
        np.repeat(starts - (ends - lengths) * step, lengths)
        + np.arange(ends[-1] if len(ends) else 0) * step
    )


def iter_pairs_by_key(
    keys: np.ndarray, left: np.ndarray, right: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield all pairs of ``left`` and ``right`` indices that have equal keys, in bounded batches.

    ``keys`` must be sorted, and ``left`` and ``right`` must be ascending indices into it.
    """
    match_starts = np.searchsorted(keys[right], keys[left])
    match_counts = np.searchsorted(keys[right], keys[left], "right") - match_starts
    for batch in np.split(
        np.arange(len(left)),
        np.flatnonzero(np.diff(np.cumsum(match_counts) // _PAIR_BATCH_SIZE)) + 1,
    ):
        yield left[batch].repeat(match_counts[batch]), right[
            concat_ranges(match_starts[batch], match_counts[batch])
        ]
