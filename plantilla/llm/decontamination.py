"""Detect benchmark items in documents with size-partitioned MinHash containment search (Zhu et al., 2016).

MinHash estimates Jaccard similarity, which is very low between a short item and a long document that contains it. Items
are therefore partitioned by size, and for each partition, documents are split into windows of twice its upper bound
with 50% overlap. A contained item falls entirely within one window, where the containment threshold gives a lower bound
on Jaccard similarity. That bound determines how many hash functions the partition needs. Every candidate match is then
verified against the shingles of the full document.

Item signatures are computed on the executors. A small benchmark is broadcast, so the documents are scanned once with no
shuffle. A larger one is joined to the windows' MinHash values instead, which takes three scans regardless of its size.
"""

import math
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    monotonically_increasing_id,
    octet_length,
    xxhash64,
)

from plantilla.llm.batches import Columns, map_chunks, find_run_starts
from plantilla.llm.corpus import drop_documents, stored_steps, texts
from plantilla.llm.ragged import Ragged, concat_ranges
from plantilla.llm.sieve import Sieve
from plantilla.llm.words import Words, permutation_multipliers, scramble, shingles
from plantilla.operators.skew import lookup_join
from plantilla.workspace import materialize

_SMALLEST_PARTITION = 16
_CHUNK_BYTES = 1 << 18
_SCHEMA = "doc_id long, item_id long, containment double"

# Maps the word hashes of a batch of texts to (row indices, keys) for the keys that may match a benchmark item.
KeyFinder = Callable[[Ragged], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class ContainmentConfig:
    """Configuration for the containment search.

    A document matches an item if it contains at least the fraction ``containment`` of the item's distinct shingles.
    If those shingles are contiguous, the false negative rate is at most ``miss_rate``, and far lower for a full copy.
    The benchmark is broadcast if its shingles and signatures fit in ``broadcast_bytes``, which only affects the plan.
    """

    containment: float = 0.5
    shingle_words: int = 5
    miss_rate: float = 1e-4
    broadcast_bytes: int = 1 << 25

    def n_hashes(self, size: int, upper_bound: int) -> int:
        """Return how many hash functions an item of ``size`` shingles needs for windows of ``2 * upper_bound``."""
        overlap = self.containment * size
        return math.ceil(
            math.log(self.miss_rate)
            / math.log(1 - overlap / (2 * upper_bound + size - overlap))
        )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContainmentConfig = ContainmentConfig(),
) -> DataFrame:
    """Return ``doc_id``, ``item_id`` and exact ``containment`` for each benchmark item found in each row of ``docs``.

    ``benchmark`` needs an integer ``item_id`` and a ``text`` column. Matching ignores case and punctuation, and texts
    are never truncated. An item shorter than one shingle matches wherever its words appear consecutively, so exclude
    items that are common phrases. Null texts and texts without words never match. Benchmark items are deduplicated.
    """
    with stored_steps(docs.sparkSession, "decontamination") as persist:
        items = persist(
            _compute_signatures(
                texts(
                    benchmark.select(col("item_id").alias("doc_id"), "text")
                ).distinct(),
                config,
            )
        )
        size_aggs = (
            F.max(F.size("keys")),
            F.sum(F.size("keys")),
            F.sum(octet_length("shingles") + 16 * F.size("keys")),
        )
        stats = items.groupBy("width", "upper").agg(*size_aggs).collect()
        partitions = {
            (width, upper_bound): n_hashes for width, upper_bound, n_hashes, *_ in stats
        }
        key_filter = Sieve.of(
            items.select(explode("keys").alias("hash")),
            sum(n_keys for *_, n_keys, _ in stats),
        )
        broadcast_bits = docs.sparkSession.sparkContext.broadcast(key_filter.bits)

        def find_keys(words: Ragged) -> tuple[np.ndarray, np.ndarray]:
            candidates = [(np.empty(0, np.int64), np.empty(0, np.int64))]
            for rows, keys in _iter_document_keys(words, partitions, config):
                window_idx, hash_idx = np.nonzero(
                    Sieve(broadcast_bits.value).may_hold(keys)
                )
                candidates.append(
                    (rows[window_idx], keys[window_idx, hash_idx].view(np.int64))
                )
            return tuple(map(np.concatenate, zip(*candidates)))

        is_contained = col("containment") >= config.containment
        if sum(n_bytes for *_, n_bytes in stats) <= config.broadcast_bytes:
            return _search_by_broadcast(texts(docs), items, find_keys).where(
                is_contained
            )
        return materialize(
            _search_by_join(texts(docs), items, find_keys, persist).where(is_contained),
            "contamination",
        )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContainmentConfig = ContainmentConfig(),
) -> DataFrame:
    """Drop the rows of ``docs`` that contain a benchmark item, preserving all columns.

    Rows with the same id, including a null id, are dropped together.
    """
    return drop_documents(docs, find_contamination(docs, benchmark, config))


def _compute_signatures(items: DataFrame, config: ContainmentConfig) -> DataFrame:
    """Compute each item's distinct ``shingles`` of ``width`` words, partition ``upper`` bound and MinHash ``keys``.

    Items with very few shingles would need far more hashes, so they use the shingles as keys and set ``upper`` to 1.
    """

    def hash_chunk(chunk: pa.RecordBatch) -> Columns:
        words = Words.terms(chunk["text"]).hashes()
        records = []
        for row in np.flatnonzero(words.lengths):
            width = min(len(words.row(row)), config.shingle_words)
            upper_bound, keys = 1, (
                item_shingles := np.unique(_compute_shingles(words.row(row), width))
            )
            if 2 * len(item_shingles) > _SMALLEST_PARTITION:
                upper_bound = 1 << (len(item_shingles) - 1).bit_length()
                keys = scramble(
                    (
                        item_shingles[:, None]
                        * permutation_multipliers(
                            config.n_hashes(len(item_shingles), upper_bound)
                        )
                    ).min(axis=0)
                )
            records.append(
                (
                    chunk["doc_id"][row].as_py(),
                    width,
                    upper_bound,
                    item_shingles.tobytes(),
                    keys.view(np.int64),
                )
            )
        return list(zip(*records)) or [[]] * 5

    signatures = map_chunks(
        items,
        hash_chunk,
        "item_id long, width int, upper long, shingles binary, keys array<long>",
    )
    return signatures.withColumn("item", monotonically_increasing_id())


def _search_by_broadcast(
    docs: DataFrame, items: DataFrame, find_keys: KeyFinder
) -> DataFrame:
    item_columns = {
        name: column.combine_chunks()
        for name, column in zip(items.columns, items.toArrow().columns)
    }
    signatures = Ragged.from_lists(item_columns.pop("keys"))
    order = np.argsort(signatures.values)
    index = docs.sparkSession.sparkContext.broadcast(
        (item_columns, signatures.values[order], signatures.owners()[order])
    )

    def search_chunk(chunk: pa.RecordBatch) -> Columns:
        (columns, sorted_keys, item_idx), words = (
            index.value,
            Words.terms(chunk["text"]).hashes(),
        )
        rows, keys = find_keys(words)
        low = np.searchsorted(sorted_keys, keys)
        high = np.searchsorted(sorted_keys, keys, "right")
        rows, candidates = np.divmod(
            np.unique(
                rows.repeat(high - low) << 32 | item_idx[concat_ranges(low, high - low)]
            ),
            1 << 32,
        )
        containment = _compute_containment(
            words,
            rows,
            columns["width"].take(candidates),
            columns["shingles"].take(candidates),
        )
        return (
            chunk["doc_id"].take(rows),
            columns["item_id"].take(candidates),
            containment,
        )

    return map_chunks(docs, search_chunk, _SCHEMA, chunk_bytes=_CHUNK_BYTES)


def _search_by_join(
    docs: DataFrame, items: DataFrame, find_keys: KeyFinder, persist: Callable
) -> DataFrame:
    """Find and verify candidates, using a ``digest`` of the text as the join key since ids may be null or duplicated."""

    def extract_keys(chunk: pa.RecordBatch) -> Columns:
        rows, keys = find_keys(Words.terms(chunk["text"]).hashes())
        return chunk["digest"].take(rows), keys

    def verify_candidates(chunk: pa.RecordBatch) -> Columns:
        words = Words.terms(chunk["text"]).hashes()
        rows = np.arange(len(chunk))
        return (
            chunk["doc_id"],
            chunk["item_id"],
            _compute_containment(words, rows, chunk["width"], chunk["shingles"]),
        )

    docs = docs.withColumn("digest", xxhash64("text"))
    doc_keys = persist(
        map_chunks(
            docs, extract_keys, "digest long, key long", chunk_bytes=_CHUNK_BYTES
        ).distinct()
    )
    collisions = lookup_join(
        doc_keys,
        items.select("item", explode("keys").alias("key")),
        ["key"],
        ["digest"],
    )
    candidates = persist(collisions.select("digest", "item").distinct())
    candidates = lookup_join(candidates, items.drop("keys"), ["item"], ["digest"])
    return map_chunks(
        lookup_join(docs, candidates, ["digest"], ["doc_id"]),
        verify_candidates,
        _SCHEMA,
    )


def _compute_shingles(words: np.ndarray, width: int) -> np.ndarray:
    return shingles(Ragged.of_lengths(words, [len(words)]), width).values


def _compute_containment(
    words: Ragged, rows: np.ndarray, widths: pa.Array, packed_shingles: pa.Array
) -> np.ndarray:
    """Return the fraction of each item's shingles found in its paired text. ``rows`` must be sorted ascending."""
    containment = np.empty(len(rows))
    shingle_sets = Ragged.from_bytes(packed_shingles, np.uint64)
    widths = widths.to_numpy()
    for start, pairs in zip(
        run_starts := find_run_starts(rows, widths),
        np.split(np.arange(len(rows)), run_starts[1:]),
    ):
        doc_shingles = np.sort(_compute_shingles(words.row(rows[start]), widths[start]))
        for pair in pairs:
            item_shingles = shingle_sets.row(pair)
            containment[pair] = np.mean(
                np.searchsorted(doc_shingles, item_shingles)
                < np.searchsorted(doc_shingles, item_shingles, "right")
            )
    return containment


def _iter_document_keys(
    words: Ragged, partitions: Mapping[tuple[int, int], int], config: ContainmentConfig
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each size partition, yield every window's row index and its keys, one per hash function."""
    for doc_shingles in (
        shingles(words, width) for width, upper_bound in partitions if upper_bound == 1
    ):
        yield doc_shingles.owners(), doc_shingles.values[:, None]
    if not (
        n_hashes := {
            upper_bound: count
            for (_, upper_bound), count in partitions.items()
            if upper_bound > 1
        }
    ):
        return
    doc_shingles = shingles(words, config.shingle_words)
    multipliers = permutation_multipliers(max(n_hashes.values())).astype(np.uint64)
    starts, blocks = _block_starts(doc_shingles, block_size := _SMALLEST_PARTITION)
    last_idx = doc_shingles.offsets[1:].repeat(blocks.lengths) - 1
    minhashes = doc_shingles.values[starts, None] * multipliers
    for offset in range(1, block_size):
        np.minimum(
            minhashes,
            doc_shingles.values[np.minimum(starts + offset, last_idx), None]
            * multipliers,
            out=minhashes,
        )

    while block_size <= max(n_hashes):
        # Each window spans two adjacent blocks. Every second window becomes a block at the next size.
        last_idx = blocks.offsets[1:].repeat(blocks.lengths) - 1
        minhashes = np.minimum(
            minhashes, minhashes[np.minimum(np.arange(len(minhashes)) + 1, last_idx)]
        )
        if block_size in n_hashes:
            yield blocks.owners(), scramble(minhashes[:, : n_hashes[block_size]])
        starts, blocks = _block_starts(blocks, 2)
        minhashes = minhashes[starts]
        block_size = 2 * block_size


def _block_starts(rows: Ragged, block_size: int) -> tuple[np.ndarray, Ragged]:
    """Split each row into blocks of ``block_size`` and return their start offsets, both flat and grouped by row."""
    n_blocks = -(-rows.lengths // block_size)
    starts = concat_ranges(rows.offsets[:-1], n_blocks, block_size)
    return starts, Ragged.of_lengths(starts, n_blocks)
