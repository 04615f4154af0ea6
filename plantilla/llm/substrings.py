"""Exact substring deduplication across a corpus, using super-k-mer partitioning (Li et al., 2013).

The *minimiser* of a window of words is its short n-gram with the lowest hash. Identical windows share a minimiser, as
do many consecutive windows, so each such run is shuffled to the minimiser's bucket as one string, a *super-k-mer*.
Within a bucket, windows are sorted and counted by their actual words, so hash collisions never cause false duplicates.

Minimisers are counted first. One that is unique in the corpus cannot belong to a repeated window, so its text is not
shuffled. One with too many windows for a single task is salted across several buckets, whose partial counts are then
summed per window.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    collect_set,
    inline,
    pmod,
    struct,
    when,
    xxhash64,
)

from plantilla.llm.batches import (
    Columns,
    chunks,
    map_chunks,
    map_partitions,
    find_run_starts,
    align_batches_by_key,
)
from plantilla.llm.corpus import stored_steps, texts
from plantilla.llm.ragged import Ragged, concat_ranges
from plantilla.llm.words import Words, scramble, shingles
from plantilla.operators.skew import lookup_join
from plantilla.workspace import materialize

# Join key that tolerates null and duplicate IDs. Rows with the same key have the same text, and so the same result.
_ROW_KEYS = ["id_hash", "text_hash"]
_MINIMISER_WORDS = 6
_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)


def remove_repeated_passages(
    docs: DataFrame, window_size: int = 35, bucket_windows: int = 100_000
) -> DataFrame:
    """Remove every sequence of ``window_size`` words that occurs more than once, within or across documents.

    Words are split on ASCII whitespace and compared exactly. All occurrences are removed, including the first, and
    duplicate rows count as repeats of each other. Texts with fewer than ``window_size`` words keep all their words.

    Returns ``doc_id``, ``n_words``, ``n_removed``, ``text`` (the remaining words joined by single spaces) and ``spans``
    (the removed word ranges, zero-based and end-exclusive). ``bucket_windows`` bounds per-task memory and does not
    affect results.
    """
    rows = texts(docs).withColumns(
        {"id_hash": xxhash64("doc_id"), "text_hash": xxhash64("text")}
    )
    with stored_steps(docs.sparkSession, "substrings") as checkpoint:
        runs = checkpoint(_find_minimiser_runs(rows, window_size))
        minimiser_counts = runs.groupBy("minimiser").agg(
            F.sum("n_places").alias("n_places"), F.sum("n_windows").alias("load")
        )
        n_salts = ceil(col("load") / bucket_windows).alias("ways")
        repeated_minimisers = checkpoint(
            minimiser_counts.where("n_places > 1").select("minimiser", n_salts)
        )
        runs = lookup_join(
            runs, repeated_minimisers, ["minimiser"], [*_ROW_KEYS, "first"]
        )
        bucket = xxhash64(
            "minimiser", pmod(xxhash64(*_ROW_KEYS, "first"), "ways")
        ).alias("bucket")
        run = struct("first", "n_windows", bucket, (col("ways") > 1).alias("is_split"))
        runs_by_doc = checkpoint(
            runs.groupBy(*_ROW_KEYS).agg(collect_set(run).alias("runs"))
        )

        super_kmers = _build_super_kmers(rows.join(runs_by_doc, _ROW_KEYS), window_size)
        window_counts = checkpoint(
            _count_windows(
                super_kmers.repartition("bucket").sortWithinPartitions("bucket"),
                window_size,
            )
        )
        span = struct(
            "first", (col("first") + col("n_windows") + window_size - 1).alias("end")
        )
        spans = (
            _find_repeated_windows(window_counts)
            .groupBy(*_ROW_KEYS)
            .agg(collect_set(span).alias("spans"))
        )
        spans = materialize(spans, "repeated_spans")
    schema = "doc_id long, n_words long, n_removed long, text string, spans array<struct<start: long, end: long>>"
    return map_chunks(
        rows.join(spans, _ROW_KEYS, "left").drop(*_ROW_KEYS), _remove_spans, schema
    )


def _find_minimiser_runs(rows: DataFrame, window_size: int) -> DataFrame:
    """Find runs of consecutive windows that share a ``minimiser``, and count its distinct positions in each run."""
    ngram_size = min(_MINIMISER_WORDS, window_size)
    ngrams_per_window = window_size - ngram_size + 1

    def find_runs(chunk: pa.RecordBatch) -> Columns:
        word_hashes = Words.split(chunk["text"]).hashes()
        ngrams = shingles(word_hashes, ngram_size)
        # Pack the position into the low bits so that each window's minimum also locates its leftmost minimiser.
        rolling_min = ngrams.values & ~_LOW_32_BITS_MASK | np.arange(
            len(ngrams.values), dtype=np.uint64
        )
        width = 1
        while width < ngrams_per_window:
            step = min(width, ngrams_per_window - width)
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            width = width + step
        n_windows = np.maximum(word_hashes.lengths - window_size + 1, 0)
        starts = concat_ranges(ngrams.offsets[:-1], n_windows)
        row_ids = np.arange(len(chunk)).repeat(n_windows)
        positions = (rolling_min[starts] & _LOW_32_BITS_MASK).astype(np.int64)
        minimisers = ngrams.values[positions]
        run_starts = find_run_starts(row_ids, minimisers)
        run_bounds = np.append(run_starts, len(starts))
        n_positions = np.diff(np.searchsorted(find_run_starts(positions), run_bounds))
        key_cols = [chunk[name].take(row_ids[run_starts]) for name in _ROW_KEYS]
        start_in_doc = starts[run_starts] - ngrams.offsets[row_ids[run_starts]]
        return (
            *key_cols,
            start_in_doc,
            np.diff(run_bounds),
            n_positions,
            minimisers[run_starts].view(np.int64),
        )

    schema = "id_hash long, text_hash long, first int, n_windows int, n_places int, minimiser long"
    return map_chunks(rows.drop("doc_id"), find_runs, schema)


def _join_word_ranges(
    words: pa.Array, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    """Join each range of ``words`` into a space-separated string."""
    return _join_with_spaces(
        Ragged.of_lengths(words.take(concat_ranges(starts, lengths)), lengths)
    )


def _join_with_spaces(words: Ragged) -> pa.Array:
    return pc.binary_join(words.to_lists(), pa.scalar(" ", words.values.type))


def _build_super_kmers(rows: DataFrame, window_size: int) -> DataFrame:
    def extract_super_kmers(chunk: pa.RecordBatch) -> Columns:
        words = Words.split(chunk["text"])
        runs = chunk["runs"].flatten()
        row_ids = np.arange(len(chunk)).repeat(chunk["runs"].value_lengths().to_numpy())
        start_in_doc, n_windows, bucket, is_salted = runs.flatten()
        text = _join_word_ranges(
            words.strings(),
            words.offsets[row_ids] + start_in_doc.to_numpy(),
            n_windows.to_numpy() + window_size - 1,
        )
        return (
            *(chunk[name].take(row_ids) for name in _ROW_KEYS),
            start_in_doc,
            bucket,
            is_salted,
            text,
        )

    schema = "id_hash long, text_hash long, first int, bucket long, is_split boolean, text string"
    return map_chunks(rows.drop("doc_id"), extract_super_kmers, schema)


def _count_windows(super_kmers: DataFrame, window_size: int) -> DataFrame:
    """Count the windows in ``super_kmers``, which must be partitioned and sorted by bucket.

    Output rows with a null ``window`` are runs of repeated windows. A salted bucket only has partial counts, so it also
    emits the text of each distinct window, with its local ``count`` and first position.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in align_batches_by_key(chunks(batches, "text"), "bucket"):
            words = Words.split(chunk["text"])
            strings = words.strings()
            n_windows = words.counts - window_size + 1
            starts, row_ids = concat_ranges(words.offsets[:-1], n_windows), np.arange(
                len(chunk)
            ).repeat(n_windows)
            positions = (
                starts - words.offsets[row_ids] + chunk["first"].to_numpy()[row_ids]
            )
            first_indices, inverse, counts = _distinct_windows(
                strings.dictionary_encode().indices.to_numpy(), starts, window_size
            )

            is_repeated = counts[inverse] > 1
            run_starts = find_run_starts(row_ids, is_repeated)
            run_starts, run_lengths = (
                run_starts[is_repeated[run_starts]],
                np.diff(run_starts, append=len(starts))[is_repeated[run_starts]],
            )
            nulls = pa.nulls(len(run_starts))
            yield *(
                chunk[name].take(row_ids[run_starts]) for name in _ROW_KEYS
            ), positions[run_starts], run_lengths, nulls, nulls

            is_salted = chunk["is_split"].to_numpy(zero_copy_only=False)[
                row_ids[first_indices]
            ]
            first_indices, ones = first_indices[is_salted], np.ones(
                is_salted.sum(), np.int64
            )
            text = _join_word_ranges(strings, starts[first_indices], ones * window_size)
            yield *(
                chunk[name].take(row_ids[first_indices]) for name in _ROW_KEYS
            ), positions[first_indices], ones, text, counts[is_salted]

    return map_partitions(
        super_kmers,
        count_partition,
        "id_hash long, text_hash long, first long, n_windows long, window string, count long",
    )


def _distinct_windows(
    word_ids: np.ndarray, starts: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the first indices into ``starts``, inverse indices and counts of distinct windows, like ``np.unique``.

    Windows are sorted by hash for speed. In the rare case of a hash collision, this falls back to sorting by word IDs.
    """
    hashes = shingles(
        Ragged(scramble(word_ids.astype(np.uint64)), np.array([0, len(word_ids)])),
        window_size,
    ).values[starts]
    windows = np.lib.stride_tricks.sliding_window_view(word_ids, window_size)
    _, first_indices, inverse, counts = np.unique(hashes, True, True, True)
    duplicate_indices = np.flatnonzero(first_indices[inverse] != np.arange(len(starts)))
    if not np.array_equal(
        windows[starts[duplicate_indices]],
        windows[starts[first_indices[inverse[duplicate_indices]]]],
    ):
        _, first_indices, inverse, counts = np.unique(
            windows[starts], True, True, True, axis=0
        )
    return first_indices, inverse.ravel(), counts


def _find_repeated_windows(window_counts: DataFrame) -> DataFrame:
    """Return the runs that repeat within a bucket, plus the windows that only repeat across salted buckets."""
    location_cols = [*_ROW_KEYS, "first", "n_windows"]
    singletons = collect_list(when(col("count") == 1, struct(*location_cols))).alias(
        "alone"
    )
    totals = (
        window_counts.where("window IS NOT NULL")
        .groupBy("window")
        .agg(F.sum("count").alias("total"), singletons)
    )
    local_repeats = window_counts.where("window IS NULL").select(*location_cols)
    return local_repeats.unionByName(totals.where("total > 1").select(inline("alone")))


def _remove_spans(chunk: pa.RecordBatch) -> Columns:
    words = Words.split(chunk["text"])
    n_words = len(words.starts)
    row_ids = np.arange(len(chunk))
    doc_offsets = words.offsets[
        row_ids.repeat(chunk["spans"].value_lengths().fill_null(0).to_numpy())
    ]
    span_starts, span_ends = (
        doc_offsets + field.to_numpy() for field in chunk["spans"].flatten().flatten()
    )
    is_removed = (
        np.cumsum(
            np.bincount(span_starts, minlength=n_words + 1)
            - np.bincount(span_ends, minlength=n_words + 1)
        )[:-1]
        > 0
    )
    retained_indices = Ragged(np.arange(n_words), words.offsets).where(~is_removed)
    text = _join_with_spaces(
        Ragged(words.strings().take(retained_indices.values), retained_indices.offsets)
    )

    word_row_ids = row_ids.repeat(words.counts)
    run_starts = find_run_starts(word_row_ids, is_removed)
    run_starts, run_ends = (
        run_starts[is_removed[run_starts]],
        np.append(run_starts[1:], n_words)[: len(run_starts)][is_removed[run_starts]],
    )
    doc_offsets = words.offsets[word_row_ids[run_starts]]
    spans = pa.StructArray.from_arrays(
        [pa.array(run_starts - doc_offsets), pa.array(run_ends - doc_offsets)],
        ["start", "end"],
    )
    spans = Ragged.of_owners(spans, word_row_ids[run_starts], len(chunk)).to_lists()
    return (
        chunk["doc_id"],
        words.counts,
        words.counts - retained_indices.lengths,
        text,
        spans,
    )
