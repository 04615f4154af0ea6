"""Vectorized tokenization and hashing of a text column, without creating a Python object per word."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from plantilla.llm.ragged import Ragged

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_SHORT_WORD_BYTES = 32
_IS_TERM_BYTE = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])


class Words:
    """Byte spans of the words in a batch of texts. Text ``i`` has words ``offsets[i]`` to ``offsets[i + 1]``."""

    def __init__(self, texts: Ragged, in_word: np.ndarray):
        padded = np.concatenate(([False], in_word, [False]))
        prev_in_word = padded[:-1]
        next_in_word = padded[1:]
        is_continuation = prev_in_word & next_in_word
        is_continuation[texts.offsets] = False
        self.data, self._in_word = texts.values, in_word
        self.starts = np.flatnonzero(next_in_word ^ is_continuation)
        self.sizes = np.flatnonzero(prev_in_word ^ is_continuation) - self.starts
        self.offsets = np.searchsorted(self.starts, texts.offsets)

    @classmethod
    def split(cls, texts: pa.Array) -> "Words":
        """Tokenize on ASCII whitespace, without normalization."""
        raw = Ragged.from_bytes(texts)
        return cls(raw, (raw.values != 0x20) & (raw.values - np.uint8(0x09) > 4))

    @classmethod
    def terms(cls, texts: pa.Array) -> "Words":
        """Tokenize into lowercase alphanumeric terms, so that case and punctuation are ignored."""
        raw = Ragged.from_bytes(pc.utf8_lower(texts))
        data = raw.values
        in_word = _IS_TERM_BYTE.take(raw.values)
        # Non-ASCII punctuation and spaces in U+0080-00BF, U+2000-207F and U+3000-303F are also delimiters.
        latin = np.flatnonzero(data == 0xC2)
        wide = np.flatnonzero(data >> 1 == 0xE2 >> 1)
        wide = wide[
            (data[wide + 1] == 0x80) | ((data[wide] == 0xE2) & (data[wide + 1] == 0x81))
        ]
        in_word[np.concatenate((latin, latin + 1, wide, wide + 1, wide + 2))] = False
        return cls(raw, in_word)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def strings(self) -> pa.Array:
        """Return the words of all texts as a flat array, in order."""
        return (
            Ragged.of_lengths(self.data[self._in_word], self.sizes)
            .to_bytes()
            .view(pa.large_string())
        )

    def hashes(self) -> Ragged:
        """Return a 64-bit hash of each word. Hashing of short words is vectorized over 8-byte chunks."""
        sizes = self.sizes
        padded = np.concatenate((self.data, np.zeros(8, np.uint8)))
        uint64_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        first_chunk = uint64_view[self.starts] & _LOW_BYTE_MASKS.take(
            sizes, mode="clip"
        )
        hashes = scramble(first_chunk + sizes.astype(np.uint64) * _HASH_MULTIPLIER)
        pending = np.flatnonzero(sizes > 8)
        for pos in range(8, _SHORT_WORD_BYTES, 8):
            chunk = uint64_view[self.starts[pending] + pos] & _LOW_BYTE_MASKS.take(
                sizes[pending] - pos, mode="clip"
            )
            hashes[pending] = scramble(hashes[pending] ^ chunk)
            pending = pending[sizes[pending] > pos + 8]
        for word_idx in pending:
            hashes[word_idx] = xxhash.xxh3_64_intdigest(
                padded[self.starts[word_idx] :][: sizes[word_idx]]
            )
        return Ragged(hashes, self.offsets)


def scramble(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every input bit affects every output bit."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


def combine_hashes(columns: list[np.ndarray]) -> np.ndarray:
    """Combine hash columns element-wise into one order-sensitive hash."""
    combined = columns[0].copy()
    for column in columns[1:]:
        combined *= _HASH_MULTIPLIER
        combined += column
    return scramble(combined)


def shingles(words: Ragged, width: int) -> Ragged:
    """Hash each window of ``width`` consecutive word hashes per row. Shorter rows produce no shingles."""
    n = max(len(words.values) - width + 1, 0)
    window_hashes = combine_hashes(
        [words.values[shift : shift + n] for shift in range(width)]
    )
    is_within_row = np.repeat(words.offsets[1:], words.lengths)[:n] >= np.arange(
        width, n + width
    )
    return Ragged.of_lengths(
        window_hashes[is_within_row], np.maximum(words.lengths - width + 1, 0)
    )


def occurrence_numbers(values: np.ndarray) -> np.ndarray:
    """Return, for each element, the number of earlier occurrences of the same value."""
    counts = np.zeros(len(values), np.uint64)
    sorted_values = np.sort(values)
    is_duplicate = sorted_values[1:] == sorted_values[:-1]
    if is_duplicate.any():
        idx = np.arange(1, len(values))
        counts[np.argsort(values, kind="stable")[1:]] = idx - np.maximum.accumulate(
            np.where(is_duplicate, 0, idx)
        )
    return counts


def permutation_multipliers(n: int) -> np.ndarray:
    """Return ``n`` odd 32-bit multipliers, each defining a pseudorandom permutation of well-mixed hashes."""
    return scramble(np.arange(1, n + 1, dtype=np.uint64) * _HASH_MULTIPLIER).astype(
        np.uint32
    ) | np.uint32(1)
