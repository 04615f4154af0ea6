"""Text tokenization with the ``tokenizers`` library, with a cache to avoid re-encoding repeated words."""

import json
import os
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from plantilla.llm.ragged import Ragged

_MAX_REMEMBERED_BYTES = 3 << 23
_PIECES_PER_TEXT = 64
# In UTF-8, every non-ASCII whitespace character has one of these as its second-to-last byte.
_MAY_BE_WHITE_SPACE = (0xC2, 0x9A, 0x80, 0x81)
_SPLIT_CHARS = " \n.,;:!?"
_IS_SPLIT_BYTE = np.array([chr(byte) in _SPLIT_CHARS for byte in range(256)])
_IS_ASCII_ALNUM = np.array([byte < 0x80 and chr(byte).isalnum() for byte in range(256)])


class TextEncoder:
    """Encodes whole columns to the same token ids as ``Tokenizer.encode(text, add_special_tokens=False)``.

    Byte-level BPE never merges a word with the whitespace or punctuation that follows it. For these tokenizers, texts
    are split into pieces at those boundaries and only uncached pieces are encoded. Other tokenizers encode full texts.
    """

    def __init__(self, definition: str):
        # Spark already runs one task per core, so disable the tokenizer's own parallelism by default.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self._can_cut = _splits_at_spaces(json.loads(definition))
        self.n_ids = max(vocabulary.values()) + 1
        self._token_bytes = np.zeros(self.n_ids, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self._pieces = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array) -> Ragged:
        if not self._can_cut:
            return self._through_library(texts)
        raw = Ragged.from_bytes(texts)
        split_offsets = _find_split_offsets(raw)
        pieces = (
            Ragged(raw.values, split_offsets)
            .to_bytes()
            .view(pa.large_string())
            .dictionary_encode()
        )
        dict_indices = (
            pc.index_in(self._pieces, pieces.dictionary).fill_null(-1).to_numpy()
        )
        if self._pieces.nbytes > _MAX_REMEMBERED_BYTES:
            hits = np.flatnonzero(dict_indices >= 0)
            self._pieces, self._ids, dict_indices = (
                self._pieces.take(hits),
                self._ids.take(hits),
                dict_indices[hits],
            )
        cache_indices = np.full(len(pieces.dictionary), -1)
        cache_indices[dict_indices[dict_indices >= 0]] = np.flatnonzero(
            dict_indices >= 0
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._pieces) + np.arange(len(misses))
        self._remember(pieces.dictionary.take(misses))
        ids = Ragged.from_bytes(
            self._ids.take(cache_indices[pieces.indices.to_numpy()]), np.uint32
        )
        return Ragged(
            ids.values, ids.offsets[np.searchsorted(split_offsets, raw.offsets)]
        )

    def _remember(self, pieces: pa.Array) -> None:
        raw = Ragged.from_bytes(pieces)
        # The tokenizer is faster on longer inputs, so concatenate pieces wherever a token boundary is guaranteed.
        is_joined = np.isin(
            raw.offsets,
            _find_split_offsets(Ragged(raw.values, raw.offsets[[0, -1]]))[1:-1],
            kind="table",
        )
        is_joined[::_PIECES_PER_TEXT] = False
        joined = (
            Ragged(raw.values, raw.offsets[~is_joined])
            .to_bytes()
            .view(pa.large_string())
        )
        ids = self._through_library(joined).values
        # Byte-level tokens have one character per byte, so cumulative token lengths locate the piece boundaries.
        token_starts = np.concatenate(([0], np.cumsum(self._token_bytes[ids])))
        ids_by_piece = Ragged(ids, np.searchsorted(token_starts, raw.offsets))
        self._pieces = pa.concat_arrays([self._pieces, pieces])
        self._ids = pa.concat_arrays([self._ids, ids_by_piece.to_bytes()])

    def _through_library(self, texts: pa.Array) -> Ragged:
        text_list = texts.to_numpy(zero_copy_only=False).tolist()
        encodings = self._tokenizer.encode_batch_fast(
            text_list, add_special_tokens=False
        )
        rows = [encoding.ids for encoding in encodings]
        return Ragged.of_lengths(
            np.fromiter(chain.from_iterable(rows), np.uint32),
            [len(row) for row in rows],
        )


def _splits_at_spaces(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    added_tokens_split_safe = all(
        token["content"].isascii()
        and not (
            set(token["content"]) & set(_SPLIT_CHARS)
            or token["lstrip"]
            or token["rstrip"]
        )
        for token in definition.get("added_tokens", [])
    )
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer.get("add_prefix_space") or definition.get("normalizer"))
        and not any(
            model.get(option)
            for option in ("dropout", "end_of_word_suffix", "continuing_subword_prefix")
        )
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and added_tokens_split_safe
    )


def _find_split_offsets(texts: Ragged) -> np.ndarray:
    """Return the byte offsets of text boundaries and of guaranteed token boundaries within each text.

    A new token always starts at a space or newline after non-whitespace, at punctuation after an alphanumeric
    character, and at an alphanumeric character after a single newline.
    """
    data = np.append(texts.values, np.uint8(0))
    is_boundary = np.zeros(len(texts.values) + 2, bool)
    candidates = np.flatnonzero(_IS_SPLIT_BYTE.take(data[2:])) + 2
    prev_bytes = data[candidates - 1]
    after_non_space = (prev_bytes > 0x20) & (
        (prev_bytes < 0x80) | ~np.isin(data[candidates - 2], _MAY_BE_WHITE_SPACE)
    )
    is_boundary[candidates] = np.where(
        data[candidates] <= 0x20, after_non_space, _IS_ASCII_ALNUM[prev_bytes]
    )
    newlines = candidates[after_non_space & (data[candidates] == 0x0A)]
    is_boundary[newlines + 1] |= _IS_ASCII_ALNUM[data[newlines + 1]]
    is_boundary[texts.offsets] = True
    return np.flatnonzero(is_boundary)
