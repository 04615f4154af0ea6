"""Length-limited canonical Huffman codes, with vectorised encoding and decoding of id sequences."""

import numpy as np

from plantilla.llm.batches import find_run_starts
from plantilla.llm.ragged import Ragged, concat_ranges

MAX_CODE_BITS = 24


def code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal code lengths of at most ``max_bits`` using package-merge (Larmore and Hirschberg, 1990).

    Unused ids get length 0. If only one id is used, it gets length 1. When counts are tied, the lower id may get the
    longer code.
    """
    used_ids = np.flatnonzero(counts)
    if max_bits > MAX_CODE_BITS or len(used_ids) > 1 << max_bits:
        raise ValueError(
            f"{len(used_ids)} ids need a limit of {(len(used_ids) - 1).bit_length()} to {MAX_CODE_BITS} bits"
        )
    used_ids = used_ids[np.argsort(counts[used_ids], kind="stable")]
    leaves = counts[used_ids].astype(np.int64)
    merged, is_leaf_by_level = leaves[:0], []
    for _ in range(max_bits):
        merged = np.concatenate(
            (leaves, merged[: len(merged) // 2 * 2].reshape(-1, 2).sum(axis=1))
        )
        order = np.argsort(merged, kind="stable")
        merged = merged[order]
        is_leaf_by_level.append(order < len(leaves))

    lengths = np.zeros(len(counts), np.int64)
    n_selected = max(2 * len(used_ids) - 2, len(used_ids))
    for is_leaf in reversed(is_leaf_by_level):
        n_leaves = int(is_leaf[:n_selected].sum())
        lengths[used_ids[:n_leaves]] += 1
        n_selected = 2 * (n_selected - n_leaves)
    return lengths


class HuffmanCode:
    """A canonical Huffman code built from ``lengths``. Codes are ordered by length, then id, and written MSB first.

    Each sequence is byte-aligned and split into blocks of ``block_ids`` ids. A block's bit offset is its
    *checkpoint*, which allows the block to be decoded independently.
    """

    def __init__(self, lengths: np.ndarray, block_ids: int):
        self.lengths = lengths.astype(np.int64)
        self.block_ids = block_ids
        self.width = int(self.lengths.max(initial=1))
        self._ids = np.argsort(self.lengths, kind="stable")[
            np.count_nonzero(self.lengths == 0) :
        ]
        self._spans = 1 << (self.width - self.lengths[self._ids])
        # Codes are left-aligned in 64-bit integers.
        self._codes = np.zeros(len(lengths), np.uint64)
        self._codes[self._ids] = (np.cumsum(self._spans) - self._spans).astype(
            np.uint64
        ) << np.uint64(64 - self.width)

    def encode(self, sequences: Ragged) -> tuple[Ragged, Ragged]:
        """Return the encoded bytes and the checkpoints of each sequence."""
        ids = sequences.values.astype(np.intp)
        cumulative_bits = np.concatenate(([0], np.cumsum(self.lengths[ids])))
        payload = Ragged.of_lengths(
            np.empty(0), (np.diff(cumulative_bits[sequences.offsets]) + 7) // 8
        )
        bit_offsets = cumulative_bits[:-1] + (
            8 * payload.offsets - cumulative_bits[sequences.offsets]
        )[:-1].repeat(sequences.lengths)

        # A code spans at most two consecutive 32-bit words.
        word_idx = bit_offsets >> 5
        run_starts = find_run_starts(word_idx)
        word_pairs = np.bitwise_or.reduceat(
            self._codes[ids] >> (bit_offsets & 31).view(np.uint64), run_starts
        )
        words = np.zeros(payload.offsets[-1] // 4 + 2, np.uint32)
        words[word_idx[run_starts]] = word_pairs >> np.uint64(32)
        words[word_idx[run_starts] + 1] |= word_pairs.astype(np.uint32)

        n_blocks = -(-sequences.lengths // self.block_ids)
        checkpoints = bit_offsets[
            concat_ranges(sequences.offsets[:-1], n_blocks, self.block_ids)
        ]
        checkpoints -= 8 * payload.offsets[:-1].repeat(n_blocks)
        data = words.astype(">u4").view(np.uint8)[: payload.offsets[-1]]
        return Ragged(data, payload.offsets), Ragged.of_lengths(checkpoints, n_blocks)

    def decode(self, payload: Ragged, checkpoints: Ragged, n_ids: np.ndarray) -> Ragged:
        """Decode ``n_ids`` ids per row, starting from the row's checkpoints.

        All blocks are decoded in lockstep, one id per table lookup.
        """
        lookup_table = np.zeros(1 << self.width, np.uint32)
        lookup_table[: self._spans.sum()] = (
            self._ids << 5 | self.lengths[self._ids]
        ).repeat(self._spans)
        padded = np.concatenate((payload.values, np.zeros(4, np.uint8)))
        byte_windows = np.ndarray(
            len(payload.values) + 1, ">u4", padded, strides=(1,)
        ).astype(np.uint32)

        bit_offsets = checkpoints.values + 8 * payload.offsets[:-1].repeat(
            checkpoints.lengths
        )
        entries = np.empty(
            (min(self.block_ids, n_ids.max(initial=0)), len(bit_offsets)), np.uint32
        )
        for step_entries in entries:
            lookahead = byte_windows.take(bit_offsets >> 3, mode="clip") << (
                bit_offsets & 7
            ).astype(np.uint32)
            lookup_table.take(lookahead >> np.uint32(32 - self.width), out=step_entries)
            bit_offsets += step_entries & np.uint32(31)
        block_starts = concat_ranges(
            np.zeros(len(n_ids), np.int64), checkpoints.lengths, self.block_ids
        )
        is_valid = (
            np.arange(len(entries))
            < (n_ids.repeat(checkpoints.lengths) - block_starts)[:, None]
        )
        return Ragged.of_lengths(entries.T[is_valid] >> np.uint32(5), n_ids)
