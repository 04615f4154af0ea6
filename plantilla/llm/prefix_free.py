"""Exact counting of frequent phrases in a corpus using prefix-free parsing (Boucher et al., 2019).

Each text is split wherever a sliding window of words hashes to a trigger value. A *chunk* runs from one trigger window
to the end of the next, so adjacent chunks overlap by one window, and a duplicated passage yields the same chunks
wherever it appears. The *dictionary* lists each distinct chunk with its frequency in the parse. A chunk *owns* the
phrases that start before its closing window, all of which it fully contains. Weighting owned phrases by chunk frequency
counts every phrase occurrence in the corpus exactly once.

Most phrases are rare, so candidates are first pruned by hash, one length at a time as in Apriori: an n-gram can be
frequent only if both of its (n-1)-grams are. The membership filters allow false positives but no false negatives, and
the final count compares the actual words.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from plantilla.llm.batches import (
    Columns,
    chunks,
    map_chunks,
    map_partitions,
    find_run_starts,
)
from plantilla.llm.ragged import Ragged, concat_ranges
from plantilla.llm.sieve import Sieve
from plantilla.llm.tallies import (
    COUNT_CHUNK_BYTES,
    assign_buckets,
    count_hashes,
    reduce_buckets,
    sum_by_key,
)
from plantilla.llm.words import Words, combine_hashes, shingles

_DELIMITERS = b".,;:!?\x0a\x0b\x0c\x0d"
_IS_DELIMITER_BYTE = np.array([byte in _DELIMITERS for byte in range(256)])
_IS_WORD_BYTE = np.array([byte not in _DELIMITERS + b" \t" for byte in range(256)])
# Word separators in a chunk: a space within a delimited segment, and a newline after the segment's last word.
_SPACE, _BREAK = b" \n"

_PHRASE_COUNT_COLUMNS = ["lang", "phrase", "count"]
_MAX_BUFFERED_COUNTS = 1 << 19


def build_parse_dictionary(
    docs: DataFrame, window_size: int, modulus: int
) -> DataFrame:
    """Return each distinct ``lang``, ``chunk`` and ``owned`` (number of owned start positions) with its ``frequency``.

    ``docs`` must have ``lang`` and ``text`` columns. On average, one in ``modulus`` windows is a trigger. The result
    supports counting phrases of up to ``window_size + 1`` words.
    """

    def parse_batch(batch: pa.RecordBatch) -> Columns:
        words, word_bytes = _normalize_texts(batch["text"])
        windows = shingles(words.hashes(), window_size)
        triggers = concat_ranges(words.offsets[:-1], windows.lengths)[
            windows.values % np.uint64(modulus) == 0
        ]
        boundaries = np.union1d(triggers, words.offsets)
        starts = boundaries[:-1]
        owned = np.diff(boundaries)
        rows = np.searchsorted(words.offsets, starts, "right") - 1
        ends = np.minimum(boundaries[1:] + window_size, words.offsets[rows + 1])
        return (
            batch["lang"].take(rows),
            _extract_substrings(
                word_bytes.values, word_bytes.offsets[starts], word_bytes.offsets[ends]
            ),
            owned,
        )

    parsed = map_chunks(
        docs.select("lang", "text"),
        parse_batch,
        "lang string, chunk string, owned long",
    )
    return parsed.groupBy("lang", "chunk", "owned").agg(count("*").alias("frequency"))


def find_frequent_phrases(
    dictionary: DataFrame, max_words: int, min_count: int, checkpoint: Callable
) -> DataFrame:
    """Return ``lang``, ``phrase`` and ``count`` for words and phrases that meet ``min_count`` in a materialized dictionary."""
    n_owned = dictionary.agg(F.sum("owned")).first()[0] or 0
    hash_filters = []
    while len(hash_filters) < max_words:
        frequent_hashes = checkpoint(
            _find_frequent_hashes(dictionary, tuple(hash_filters), min_count, n_owned)
        )
        if not (n_frequent := frequent_hashes.count()):
            break
        hash_filters.append(
            dictionary.sparkSession.sparkContext.broadcast(
                Sieve.of(frequent_hashes, n_frequent).bits
            )
        )
    return _count_exact_phrases(dictionary, hash_filters, min_count, n_owned)


class _CandidatePhrases:
    """Candidate phrases of one length in a batch of chunks, with their start positions (``at``) and hashes (``keys``)."""

    def __init__(self, batch: pa.RecordBatch):
        self._words = Words.split(batch["chunk"])
        self._languages = batch["lang"].dictionary_encode()
        hashes = self._words.hashes()
        self._hashes = hashes.values
        rows = hashes.owners()
        self._language = self._languages.indices.to_numpy()[rows]
        self._goes_on = (
            self._words.data[self._words.starts + self._words.sizes] == _SPACE
        )
        self.length, self.at = 1, np.arange(len(rows))
        is_owned = self.at < (hashes.offsets[:-1] + batch["owned"].to_numpy())[rows]
        self._weight = batch["frequency"].to_numpy()[rows] * is_owned
        seeds = [
            xxhash.xxh3_64_intdigest(name)
            for name in self._languages.dictionary.cast(pa.binary()).to_pylist()
        ]
        self.keys = self._hashes ^ np.array(seeds, np.uint64)[self._language]

    @property
    def weights(self) -> np.ndarray:
        """The weight of each candidate: its chunk's frequency, or 0 in the overlap owned by the next chunk."""
        return self._weight[self.at]

    def sift(self, hash_filter: Broadcast) -> None:
        mask = Sieve(hash_filter.value).may_hold(self.keys)
        self.at, self.keys = self.at[mask], self.keys[mask]

    def lengthen(self) -> None:
        """Extend the candidates by one word by joining pairs that start at adjacent positions in the same segment."""
        extendable = np.flatnonzero(
            (np.diff(self.at) == 1) & self._goes_on[self.at[:-1]]
        )
        self.at = self.at[extendable]
        self.keys = combine_hashes(
            [self.keys[extendable], self._hashes[self.at + self.length]]
        )
        self.length += 1

    def exact_counts(
        self, hash_filters: Sequence[Broadcast], n_owned: int
    ) -> Iterator[pa.Table]:
        """Count the phrases that pass the filters, keyed by prefix id and last word to avoid hash collisions."""
        words = self._words
        vocabulary = self._words.strings().dictionary_encode()
        prefix_ids = self._language.astype(np.int64)
        word_ids = vocabulary.indices.to_numpy()
        for hash_filter in hash_filters:
            self.sift(hash_filter)
            phrase_ids, uniques = pd.factorize(
                prefix_ids[self.at] * len(word_ids)
                + word_ids[self.at + self.length - 1]
            )
            prefix_ids[self.at] = phrase_ids
            representatives = np.empty(len(uniques), np.int64)
            counts = np.zeros(len(uniques), np.int64)
            representatives[phrase_ids] = np.arange(len(phrase_ids))
            np.add.at(counts, phrase_ids, self.weights)
            first_idx = self.at[representatives]
            last_idx = self.at[representatives] + self.length - 1
            phrases = _extract_substrings(
                words.data,
                words.starts[first_idx],
                words.starts[last_idx] + words.sizes[last_idx],
            )
            languages = self._languages.dictionary.take(self._language[first_idx])
            yield pa.table(
                [
                    assign_buckets(self.keys[representatives], n_owned),
                    languages,
                    phrases,
                    counts,
                ],
                ["bucket", *_PHRASE_COUNT_COLUMNS],
            )
            self.lengthen()


def _find_frequent_hashes(
    dictionary: DataFrame,
    hash_filters: Sequence[Broadcast],
    min_count: int,
    n_owned: int,
) -> DataFrame:
    """Return the ``hash`` of each frequent phrase of ``len(hash_filters) + 1`` words."""

    def count_batch(batch: pa.RecordBatch) -> Columns:
        candidates = _CandidatePhrases(batch)
        for hash_filter in hash_filters:
            candidates.sift(hash_filter)
            candidates.lengthen()
        return sum_by_key(candidates.keys, candidates.weights)

    return count_hashes(dictionary, count_batch, "chunk", n_owned, min_count)


def _count_exact_phrases(
    dictionary: DataFrame,
    hash_filters: Sequence[Broadcast],
    min_count: int,
    n_owned: int,
) -> DataFrame:
    """Count phrases exactly. Each task pre-aggregates counts in a bounded buffer and flushes it as one row per bucket."""

    def pack_counts(buffer: list[pa.Table]) -> Columns:
        counts = _merge_counts(buffer).sort_by("bucket")
        starts = find_run_starts(buckets := counts["bucket"].to_numpy())
        offsets = np.append(starts, len(buckets))
        return buckets[starts], *(
            Ragged(counts[name].combine_chunks(), offsets).to_lists()
            for name in _PHRASE_COUNT_COLUMNS
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        buffer = []
        for batch in chunks(batches, "chunk", COUNT_CHUNK_BYTES):
            buffer += _CandidatePhrases(batch).exact_counts(hash_filters, n_owned)
            if sum(map(len, buffer)) > _MAX_BUFFERED_COUNTS:
                yield pack_counts(buffer)
                buffer = []
        if buffer:
            yield pack_counts(buffer)

    def reduce_counts(batches: Iterator[pa.RecordBatch]) -> Columns:
        totals = []
        for batch in batches:
            totals = [
                _merge_counts(
                    [
                        *totals,
                        pa.table(
                            {
                                name: batch[name].flatten()
                                for name in _PHRASE_COUNT_COLUMNS
                            }
                        ),
                    ]
                )
            ]
        frequent = totals[0].filter(pc.greater_equal(totals[0]["count"], min_count))
        return [frequent[name].combine_chunks() for name in _PHRASE_COUNT_COLUMNS]

    packed = map_partitions(
        dictionary,
        count_partition,
        "bucket long, lang array<string>, phrase array<string>, count array<long>",
    )
    return reduce_buckets(
        packed, reduce_counts, "lang string, phrase string, count long"
    )


def _merge_counts(tables: list[pa.Table]) -> pa.Table:
    """Concatenate the tables and sum ``count``, grouping by all other columns."""
    rows = pa.concat_tables(tables)
    totals = rows.group_by(
        rows.drop_columns("count").column_names, use_threads=False
    ).aggregate([("count", "sum")])
    return totals.rename_columns({"count_sum": "count"})


def _normalize_texts(texts: pa.Array) -> tuple[Words, Ragged]:
    """ASCII-lowercase and tokenize the texts. Return the words and each word's bytes with its trailing separator."""
    raw = Ragged.from_bytes(pc.ascii_lower(texts))
    in_word = _IS_WORD_BYTE.take(raw.values)
    words = Words(raw, in_word)
    separators = np.full(len(words.starts) + 1, _SPACE, np.uint8)
    separators[
        np.searchsorted(
            words.starts, np.flatnonzero(_IS_DELIMITER_BYTE.take(raw.values))
        )
    ] = _BREAK
    separators[words.offsets] = _BREAK
    word_bytes = np.insert(raw.values[in_word], np.cumsum(words.sizes), separators[1:])
    return words, Ragged.of_lengths(word_bytes, words.sizes + 1)


def _extract_substrings(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    return (
        Ragged.of_lengths(data[concat_ranges(starts, ends - starts)], ends - starts)
        .to_bytes()
        .view(pa.large_string())
    )
