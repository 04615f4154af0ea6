"""Count 64-bit hashes without the cost of shuffling one row per hash, and look up counts of the most frequent ones."""

from collections.abc import Callable, Iterator
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from plantilla.llm.batches import (
    Columns,
    chunks,
    map_chunks,
    map_partitions,
    find_run_starts,
)
from plantilla.llm.ragged import Ragged

COUNT_CHUNK_BYTES = 1 << 22

_HASHES_PER_BUCKET = 1 << 20
_MIN_BUCKETS = 512
_MAX_LISTED = 2_000_000


def count_hashes(
    rows: DataFrame,
    count_chunk: Callable[[pa.RecordBatch], Columns],
    by: str,
    n_expected: int,
    min_count: int,
) -> DataFrame:
    """Return each ``hash`` whose total ``count`` is at least ``min_count``.

    ``count_chunk`` must return a chunk's distinct unsigned hashes in ascending order, and their counts. These partial
    counts are packed into one row per hash range for the shuffle. ``n_expected`` estimates the total number of hashes.
    """

    def pack_partial_counts(chunk: pa.RecordBatch) -> Columns:
        keys, counts = count_chunk(chunk)
        bucket_starts = find_run_starts(buckets := assign_buckets(keys, n_expected))
        return buckets[bucket_starts], *(
            Ragged(values, np.append(bucket_starts, len(keys))).to_bytes()
            for values in (keys, counts)
        )

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Columns:
        keys = np.empty(0, np.uint64)
        counts = np.empty(0, np.int64)
        for chunk in chunks(batches, "keys", COUNT_CHUNK_BYTES):
            keys = np.append(keys, Ragged.from_bytes(chunk["keys"], np.uint64).values)
            keys, counts = sum_by_key(
                keys,
                np.append(counts, Ragged.from_bytes(chunk["counts"], np.int64).values),
            )
        return keys[counts >= min_count].view(np.int64), counts[counts >= min_count]

    partial_counts = map_chunks(
        rows,
        pack_partial_counts,
        "bucket long, keys binary, counts binary",
        by,
        COUNT_CHUNK_BYTES,
    )
    return reduce_buckets(partial_counts, merge_counts, "hash long, count long")


def count_packed_hashes(
    rows: DataFrame, column: str, n_expected: int, min_count: int = 2
) -> DataFrame:
    """Apply :func:`count_hashes` to a binary column of packed hashes."""

    def count_chunk(chunk: pa.RecordBatch) -> Columns:
        return np.unique(
            Ragged.from_bytes(chunk[column], np.uint64).values, return_counts=True
        )

    return count_hashes(rows.select(column), count_chunk, column, n_expected, min_count)


def assign_buckets(hashes: np.ndarray, n_expected: int) -> np.ndarray:
    """Range-partition unsigned hashes into buckets sized to fit in task memory, given ``n_expected`` total hashes."""
    return (
        hashes
        // np.uint64(2**64 // max(_MIN_BUCKETS, n_expected // _HASHES_PER_BUCKET))
    ).astype(np.int64)


def reduce_buckets(
    rows: DataFrame, total: Callable[[Iterator[pa.RecordBatch]], Columns], schema: str
) -> DataFrame:
    """Group rows by ``bucket`` and stream each group's batches through the reducer ``total``."""

    def split_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in pairwise(
                [*find_run_starts(batch["bucket"].to_numpy()), len(batch)]
            ):
                yield batch.slice(start, end - start)

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            total(bucket_batches)
            for _, bucket_batches in groupby(
                split_by_bucket(batches), lambda batch: batch["bucket"][0].as_py()
            )
        )

    return map_partitions(
        rows.repartition("bucket").sortWithinPartitions("bucket"),
        reduce_partition,
        schema,
    )


def sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys in ascending order, with their total counts."""
    order = np.argsort(keys)
    run_starts = find_run_starts(keys[order])
    return keys[order[run_starts]], np.add.reduceat(counts[order], run_starts)


def broadcast_count_threshold(counts_df: DataFrame) -> int:
    """Return a minimum count that leaves few enough hashes to broadcast, or 0 if the whole table fits."""
    cumulative_hashes = 0
    for bit_length, n_hashes in sorted(
        counts_df.groupBy(length(F.bin("count"))).count().collect(), reverse=True
    ):
        if (cumulative_hashes := cumulative_hashes + n_hashes) > _MAX_LISTED:
            return 2**bit_length
    return 0


class HashTable(NamedTuple):
    """A lookup table from hash to value. Hashes are signed and sorted in ascending order for binary search."""

    hashes: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, rows: DataFrame, value_col: str) -> "HashTable":
        """Collect ``rows`` to the driver. The input must be bounded in size and have unique ``hash`` values."""
        table = rows.select("hash", value_col).toArrow().sort_by("hash")
        return cls(table["hash"].to_numpy(), table[value_col].to_numpy())

    def get(self, hashes: np.ndarray, default: float) -> np.ndarray:
        if not len(self.hashes):
            return np.full(len(hashes), default)
        indices = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[indices] == hashes, self.values[indices], default)
