"""Similarity self-join for large groups of similar texts, without materializing all pairs or shuffling most words.

Words are tagged with their occurrence number, so each word present in one text but not the other costs an edit. Texts
that share a *blocking key* are compared using parity bitmaps of their words, whose Hamming distance is at most the
number of differing words (Sandes et al., 2020). This filter is exact up to 1024 words. Longer texts are sampled, with
the rate halved at each length *level*, and the bound is relaxed to miss fewer than one link in 100,000.

A text's blocking keys are its small buckets. Oversized buckets use *prefix filtering* instead: the keys are the text's
``max_edits + 1`` rarest words. Linked texts share at least one of these (Chaudhuri et al., 2006), while the shared
passage that causes an oversized bucket is frequent and so stays out of the prefixes.

Texts with the same key are compared in one *tile*, or in a grid of tiles for hot keys. The first pass filters on
bitmaps alone, and the second verifies the remaining candidate pairs on their words. Only links that merge two classes
are emitted.
"""

from collections.abc import Callable, Iterator
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, lit, octet_length, sort_array, struct

from plantilla.llm.batches import Columns, map_chunks, map_partitions, find_run_starts
from plantilla.llm.components import merge_components
from plantilla.llm.ragged import Ragged, iter_pairs_by_key, concat_ranges
from plantilla.llm.sieve import Sieve
from plantilla.llm.tallies import (
    HashTable,
    assign_buckets,
    count_hashes,
    count_packed_hashes,
    broadcast_count_threshold,
    reduce_buckets,
)
from plantilla.llm.words import combine_hashes, occurrence_numbers, scramble

_BITMAP_BITS = 4096
_EXACT_WORDS = 1024
_STD_DEVIATIONS = 4.5
_BYTES_PER_ASSIGNMENT_CHUNK = 1 << 24
_WORDS_PER_ALIGNMENT = 1 << 18

_METADATA_COLUMNS = ("doc_id", "class_id", "n_words", "level")
_ROLE_FLAGS = ("is_row", "is_column", "is_outsider")
# One text-to-tile assignment. ``n_earlier`` is the number of the text's keys that precede the tile's key.
_ASSIGNMENT_DTYPE = np.dtype(
    [
        ("tile", "<u8"),
        ("key", "<u8"),
        ("n_earlier", "<i8"),
        ("bitmap", "<u8", _BITMAP_BITS // 64),
    ]
    + [(name, "<i8") for name in _METADATA_COLUMNS]
    + [(name, "?") for name in _ROLE_FLAGS],
    align=True,
)


class LinkConfig(Protocol):
    """Similarity criteria for linking two texts, and the number of texts allowed on each side of a tile."""

    similarity: float
    tile_texts: int

    def max_edits(self, longer_lengths: np.ndarray) -> np.ndarray: ...

    def are_linked(self, left: Ragged, right: Ragged) -> np.ndarray: ...


def find_cross_class_links(
    docs: DataFrame, config: LinkConfig, checkpoint: Callable
) -> DataFrame:
    """Return ``src``/``dst`` edges between classes that have linked texts in a common bucket.

    ``docs`` must be materialized, with columns ``doc_id``, ``class_id``, ``words``, ``buckets`` (small buckets only)
    and ``is_crowded`` (whether the text is in an oversized bucket).
    """
    entries = checkpoint(_build_entries(docs, config, checkpoint))
    n_keys = int(entries.agg(F.sum(octet_length("keys") / 8)).first()[0] or 0)
    key_counts = checkpoint(count_packed_hashes(entries, "keys", n_keys))
    grids = _plan_tile_grids(entries, key_counts, config.tile_texts, checkpoint)

    def find_candidates(batches: Iterator[pa.RecordBatch]) -> Columns:
        assignments, _ = _sort_by_tile(pa.Table.from_batches(batches))
        is_candidate = np.zeros(len(assignments), bool)
        for a, b in _iter_candidate_pairs(assignments, config):
            is_candidate[a] = is_candidate[b] = True
        return [
            [
                np.union1d(
                    assignments["key"][is_candidate],
                    _hash_ids(assignments["doc_id"][is_candidate]),
                ).tobytes()
            ]
        ]

    def verify_candidates(batches: Iterator[pa.RecordBatch]) -> Columns:
        assignments, order = _sort_by_tile(table := pa.Table.from_batches(batches))

        def unpack_column(name: str, dtype: type) -> Ragged:
            lengths = assignments[f"n_{name}"][np.argsort(order)]
            return Ragged.of_lengths(
                Ragged.from_bytes(table[name], dtype).values, lengths
            ).take(order)

        return _verify_candidate_pairs(
            assignments,
            unpack_column("words", np.uint32),
            unpack_column("earlier", np.uint64),
            config,
        )

    # Checkpoint here: two Python steps in one task would double the Python workers that each executor keeps alive.
    packed_candidates = checkpoint(
        reduce_buckets(
            _pack_tile_assignments(entries, key_counts, grids, with_words=False),
            find_candidates,
            "hashes binary",
        )
    )
    candidate_hashes = checkpoint(
        count_packed_hashes(packed_candidates, "hashes", n_keys, min_count=1)
    )
    return reduce_buckets(
        _pack_tile_assignments(entries, candidate_hashes, grids, with_words=True),
        verify_candidates,
        "src long, dst long",
    )


def _build_entries(
    docs: DataFrame, config: LinkConfig, checkpoint: Callable
) -> DataFrame:
    """Compute the packed blocking ``keys`` and parity ``bitmap`` of each text.

    A pair is compared at the ``level`` of its longer text, so each text gets one row per level at which it can match.
    """
    oversized_bucket_docs = docs.where("is_crowded").select("words")
    n_words = (
        oversized_bucket_docs.agg(F.sum(octet_length("words") / 4)).first()[0] or 0
    )

    def count_words(chunk: pa.RecordBatch) -> Columns:
        return np.unique(_hash_word_occurrences(chunk).values, return_counts=True)

    word_counts = checkpoint(
        count_hashes(oversized_bucket_docs, count_words, "words", int(n_words), 2)
    )
    frequent_words = HashTable.of(
        word_counts.where(col("count") >= broadcast_count_threshold(word_counts)),
        "count",
    )
    broadcast_counts = docs.sparkSession.sparkContext.broadcast(tuple(frequent_words))

    def compute_signatures(chunk: pa.RecordBatch) -> Columns:
        words = _hash_word_occurrences(chunk)
        buckets = Ragged.from_lists(chunk["buckets"])
        prefix_lengths = np.minimum(
            config.max_edits(words.lengths) + 1, words.lengths
        ) * np.asarray(chunk["is_crowded"])
        prefixes = _select_rarest_words(
            words, prefix_lengths, HashTable(*broadcast_counts.value)
        )
        order = np.argsort(
            doc_indices := np.append(buckets.owners(), prefixes.owners()), kind="stable"
        )
        keys = np.append(buckets.values.view(np.uint64), prefixes.values)[order]

        min_level = _length_level(words.lengths)
        max_level = _length_level(words.lengths / config.similarity + 1)
        rows = np.arange(len(chunk)).repeat(max_level - min_level + 1)
        levels = concat_ranges(min_level, max_level - min_level + 1)
        keys = Ragged.of_owners(keys, doc_indices[order], len(chunk)).take(rows)
        keys = Ragged(
            combine_hashes([keys.values, levels.view(np.uint64).repeat(keys.lengths)]),
            keys.offsets,
        )
        passthrough_columns = (
            chunk.select(["doc_id", "class_id", "words"]).take(rows).columns
        )
        return (
            *passthrough_columns,
            words.lengths[rows],
            levels,
            _build_bitmaps(words.take(rows), levels),
            keys.to_bytes(),
        )

    schema = "doc_id long, class_id long, words binary, n_words long, level int, bitmap binary, keys binary"
    return map_chunks(
        docs.withColumn("buckets", sort_array("buckets")),
        compute_signatures,
        schema,
        "words",
    )


def _hash_word_occurrences(chunk: pa.RecordBatch) -> Ragged:
    words = Ragged.from_bytes(chunk["words"], np.uint32)
    occurrences = occurrence_numbers(words.owners() << 32 | words.values)
    return Ragged(scramble(occurrences << np.uint64(32) | words.values), words.offsets)


def _select_rarest_words(
    words: Ragged, prefix_lengths: np.ndarray, word_counts: HashTable
) -> Ragged:
    """Select each text's ``prefix_lengths`` rarest words, ordered globally by count (0 if missing) and then by hash."""
    words = words.where((prefix_lengths > 0).repeat(words.lengths))
    distinct, inverse = np.unique(words.values, return_inverse=True)
    by_frequency = np.argsort(
        word_counts.get(distinct.view(np.int64), 0), kind="stable"
    )
    sorted_indices = by_frequency[
        np.sort(words.owners() << 32 | np.argsort(by_frequency)[inverse]) & 0xFFFFFFFF
    ]
    return Ragged.of_lengths(
        distinct[sorted_indices[concat_ranges(words.offsets[:-1], prefix_lengths)]],
        prefix_lengths,
    )


def _length_level(lengths: np.ndarray) -> np.ndarray:
    return np.ceil(np.log2(np.maximum(lengths / _EXACT_WORDS, 1))).astype(np.int64)


def _build_bitmaps(words: Ragged, levels: np.ndarray) -> pa.Array:
    sampling_modulus = (1 << levels).astype(np.uint64).repeat(words.lengths)
    sample = words.where((words.values >> np.uint64(32)) % sampling_modulus == 0)
    bit_indices = sample.owners() * _BITMAP_BITS + (
        sample.values % _BITMAP_BITS
    ).astype(np.int64)
    parities = np.zeros(words.n_rows * _BITMAP_BITS, np.uint8)
    np.bitwise_xor.at(parities, bit_indices, np.uint8(1))
    return Ragged.of_lengths(
        np.packbits(parities), np.full(words.n_rows, _BITMAP_BITS // 8)
    ).to_bytes()


def _plan_tile_grids(
    entries: DataFrame, key_counts: DataFrame, tile_size: int, checkpoint: Callable
) -> list[HashTable]:
    """Return the largest class and the grid's row and column counts for each key with too many texts for one tile.

    Grid rows partition the texts outside the largest class, and grid columns partition all texts. The cost is
    therefore linear in the size of that class when few texts fall outside it.
    """
    hot_keys = key_counts.where(
        (col("count") > tile_size)
        & (col("count") >= broadcast_count_threshold(key_counts))
    )
    hot_key_table = HashTable.of(hot_keys, "count")
    if not len(hot_key_table.hashes):
        return [hot_key_table] * 3
    broadcast_hot_keys = entries.sparkSession.sparkContext.broadcast(
        tuple(hot_key_table)
    )

    def find_largest_classes(chunk: pa.RecordBatch) -> Columns:
        keys = Ragged.from_bytes(chunk["keys"], np.int64)
        keys = keys.where(HashTable(*broadcast_hot_keys.value).get(keys.values, 0) > 0)
        pairs = np.stack((keys.values, chunk["class_id"].to_numpy()[keys.owners()]))
        (hashes, classes), sizes = np.unique(pairs, axis=1, return_counts=True)
        largest = np.lexsort((-sizes, hashes))[find_run_starts(hashes)]
        return hashes[largest], classes[largest], sizes[largest]

    sizes = map_chunks(
        entries.select("class_id", "keys"),
        find_largest_classes,
        "hash long, largest long, size long",
        "keys",
    )
    sizes = sizes.groupBy("hash", "largest").agg(F.sum("size").alias("size"))
    grids = (
        sizes.groupBy("hash")
        .agg(F.max(struct("size", "largest")).alias("top"))
        .join(hot_keys, "hash")
    )
    n_rows, n_columns = (
        ceil(n_texts / tile_size)
        for n_texts in (col("count") - col("top.size"), col("count"))
    )
    grids = checkpoint(
        grids.select(
            "hash", "top.largest", n_rows.alias("rows"), n_columns.alias("columns")
        )
    )
    return [HashTable.of(grids, name) for name in ("largest", "rows", "columns")]


def _pack_tile_assignments(
    entries: DataFrame,
    selected_hashes: DataFrame,
    grids: list[HashTable],
    with_words: bool,
) -> DataFrame:
    """Build tile assignments for the keys whose ``hash`` is in ``selected_hashes``, packed by bucket.

    If ``with_words`` is set, include words and earlier keys, and assign only texts whose id hash is also selected.
    """
    entries = entries if with_words else entries.withColumn("words", lit(b""))
    hash_filter = Sieve.of(selected_hashes, selected_hashes.count())
    broadcast_lookups = entries.sparkSession.sparkContext.broadcast(
        (hash_filter.bits, [tuple(table) for table in grids])
    )
    assignment_bytes = (
        octet_length("keys") / 8 * (_ASSIGNMENT_DTYPE.itemsize + octet_length("words"))
    )
    n_bytes = int(entries.agg(F.sum(assignment_bytes)).first()[0] or 0)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        might_contain = Sieve(broadcast_lookups.value[0]).may_hold
        tables = [HashTable(*table) for table in broadcast_lookups.value[1]]
        for batch in batches:
            if with_words:
                batch = batch.filter(
                    might_contain(_hash_ids(batch["doc_id"].to_numpy()))
                )
            keys, words = Ragged.from_bytes(
                batch["keys"], np.uint64
            ), Ragged.from_bytes(batch["words"], np.uint32)
            keys = keys.where(might_contain(keys.values))
            sizes = keys.lengths * (_ASSIGNMENT_DTYPE.itemsize + 4 * words.lengths)
            for rows in np.split(
                np.arange(len(batch)),
                find_run_starts(np.cumsum(sizes) // _BYTES_PER_ASSIGNMENT_CHUNK),
            )[1:]:
                assignments, entry_indices = _assign_tiles(
                    batch.take(rows), keys.take(rows), *tables
                )
                n_earlier = assignments["n_earlier"] * with_words
                earlier_keys = Ragged.of_lengths(
                    keys.values[
                        concat_ranges(keys.offsets[rows[entry_indices]], n_earlier)
                    ],
                    n_earlier,
                )
                bucket_offsets = np.append(
                    find_run_starts(
                        buckets := assign_buckets(assignments["tile"], n_bytes // 16)
                    ),
                    len(assignments),
                )
                payloads = (
                    Ragged(payload.values, payload.offsets[bucket_offsets])
                    for payload in (words.take(rows[entry_indices]), earlier_keys)
                )
                yield buckets[bucket_offsets[:-1]], *(
                    packed.to_bytes()
                    for packed in (Ragged(assignments, bucket_offsets), *payloads)
                )

    return map_partitions(
        entries,
        pack_partition,
        "bucket long, seats binary, words binary, earlier binary",
    )


def _sort_by_tile(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return one bucket's assignments sorted by tile, along with their original indices."""
    assignments = Ragged.from_bytes(table["seats"], _ASSIGNMENT_DTYPE).values
    order = np.argsort(assignments["tile"])
    return assignments[order], order


def _hash_ids(ids: np.ndarray) -> np.ndarray:
    return scramble(ids.view(np.uint64))


def _assign_tiles(
    chunk: pa.RecordBatch,
    keys: Ragged,
    largest_classes: HashTable,
    grid_rows: HashTable,
    grid_columns: HashTable,
) -> tuple[np.ndarray, np.ndarray]:
    """Return assignments sorted by tile, along with the index in ``chunk`` of each assigned text.

    Each text is replicated to every tile in its grid column and, if outside the largest class, in its grid row too.
    """
    signed_keys = keys.values.view(np.int64)
    entry_indices = keys.owners()
    ids = chunk["doc_id"].to_numpy()
    n_rows = grid_rows.get(signed_keys, 1)
    n_columns = grid_columns.get(signed_keys, 1)
    is_row_eligible = (n_columns == 1) | (
        chunk["class_id"].to_numpy()[entry_indices]
        != largest_classes.get(signed_keys, 0)
    )
    id_hashes = (_hash_ids(ids) >> 1).view(np.int64)[entry_indices]
    base_row = id_hashes % np.maximum(n_rows, 1)
    base_column = id_hashes % n_columns

    n_replicas = n_rows + is_row_eligible * (n_columns - 1)
    key_indices = np.arange(len(signed_keys)).repeat(n_replicas)
    replica = concat_ranges(np.zeros_like(n_replicas), n_replicas)
    is_column = replica < n_rows[key_indices]
    row = np.where(is_column, replica, base_row[key_indices])
    column = (
        base_column[key_indices] + np.maximum(replica + 1 - n_rows[key_indices], 0)
    ) % n_columns[key_indices]
    assignments = np.zeros(len(key_indices), _ASSIGNMENT_DTYPE)
    assignments["tile"] = combine_hashes(
        [keys.values[key_indices], row.view(np.uint64), column.view(np.uint64)]
    )
    assignments["key"], assignments["n_earlier"] = (
        keys.values[key_indices],
        key_indices - keys.offsets[entry_indices[key_indices]],
    )
    assignments["bitmap"] = Ragged.from_bytes(
        chunk["bitmap"], np.uint64
    ).values.reshape(len(chunk), -1)[entry_indices[key_indices]]
    for name in _METADATA_COLUMNS:
        assignments[name] = chunk[name].to_numpy()[entry_indices[key_indices]]
    for name, flag in zip(
        _ROLE_FLAGS,
        (
            is_row_eligible[key_indices] & (row == base_row[key_indices]),
            is_column,
            is_row_eligible[key_indices],
        ),
    ):
        assignments[name] = flag
    order = np.argsort(assignments["tile"])
    return assignments[order], entry_indices[key_indices[order]]


def _iter_candidate_pairs(
    assignments: np.ndarray, config: LinkConfig
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of same-tile row/column pairs that pass the bitmap filter, each text's likeliest match first."""
    classes, lengths, levels = (
        assignments[name].copy() for name in ("class_id", "n_words", "level")
    )
    for a, b in iter_pairs_by_key(
        assignments["tile"],
        np.flatnonzero(assignments["is_row"]),
        np.flatnonzero(assignments["is_column"]),
    ):
        max_edits = config.max_edits(np.maximum(lengths[a], lengths[b]))
        length_diffs = np.abs(lengths[a] - lengths[b])
        is_eligible = ((classes[a] < classes[b]) | ~assignments["is_outsider"][b]) & (
            length_diffs <= max_edits
        )
        a, b, max_hamming = (
            a[is_eligible],
            b[is_eligible],
            (2 * max_edits - length_diffs)[is_eligible] / (1 << levels[a[is_eligible]]),
        )
        max_hamming += (levels[a] > 0) * _STD_DEVIATIONS * np.sqrt(max_hamming + 1)
        margin = max_hamming - np.bitwise_count(
            assignments["bitmap"][a] ^ assignments["bitmap"][b]
        ).sum(axis=1)
        order = np.flatnonzero(margin >= 0)
        order = order[np.argsort(-margin[order], kind="stable")]
        order = order[np.argsort(occurrence_numbers(a[order]), kind="stable")]
        yield a[order], b[order]


def _are_disjoint(left: Ragged, right: Ragged) -> np.ndarray:
    """Check whether corresponding rows share no hashes. The low bits of each hash are replaced by its row index."""
    row_mask = np.uint64((1 << left.n_rows.bit_length()) - 1)
    tagged = np.sort(
        np.concatenate(
            [
                side.values & ~row_mask | side.owners().view(np.uint64)
                for side in (left, right)
            ]
        )
    )
    return (
        np.bincount(
            (tagged[1:][tagged[1:] == tagged[:-1]] & row_mask).view(np.int64),
            minlength=left.n_rows,
        )
        == 0
    )


def _verify_candidate_pairs(
    assignments: np.ndarray, words: Ragged, earlier_keys: Ragged, config: LinkConfig
) -> Columns:
    """Verify each candidate pair in the tile of its first shared key, skipping classes that are already connected."""
    class_ids, class_indices = np.unique(assignments["class_id"], return_inverse=True)
    roots = np.arange(len(class_ids))
    batch_size = max(1, _WORDS_PER_ALIGNMENT // words.lengths.max())
    for a, b in _iter_candidate_pairs(assignments, config):
        batches = (
            slice(start, start + 8 * batch_size)
            for start in range(0, len(a) + 1, 8 * batch_size)
        )
        is_first_shared_key = np.concatenate(
            [
                _are_disjoint(earlier_keys.take(a[batch]), earlier_keys.take(b[batch]))
                for batch in batches
            ]
        )
        a, b = a[is_first_shared_key], b[is_first_shared_key]
        while (
            is_disconnected := roots[class_indices[a]] != roots[class_indices[b]]
        ).any():
            a, b = a[is_disconnected], b[is_disconnected]
            linked = np.flatnonzero(
                config.are_linked(
                    words.take(a[:batch_size]), words.take(b[:batch_size])
                )
            )
            roots = merge_components(
                roots, class_indices[a[linked]], class_indices[b[linked]]
            )
            a, b = a[batch_size:], b[batch_size:]
    merged = np.flatnonzero(roots != np.arange(len(class_ids)))
    return class_ids[merged], class_ids[roots[merged]]
