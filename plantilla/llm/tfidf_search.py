"""Exact nearest-neighbour search over labelled examples, by cosine similarity of full-vocabulary TF-IDF vectors.

A term's weight is ``(1 + ln(tf)) * (1 + ln((n_documents + 1) / (df + 1)))`` times its boost (``emphasis``). Case and
punctuation are ignored. The example set is small enough to index and broadcast, along with the document frequencies of
the most common terms. If the vocabulary exceeds the broadcast limit, the remaining frequencies are joined in afterwards.
Those terms occur in no example, so they affect only a document's vector norm, not its neighbours.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    inline,
    least,
    lit,
    log,
    monotonically_increasing_id,
    sqrt,
    transform,
)

from plantilla.llm.batches import Columns, map_chunks, find_run_starts
from plantilla.llm.block_max import BlockMaxIndex
from plantilla.llm.ragged import Ragged
from plantilla.llm.tallies import HashTable, count_hashes, broadcast_count_threshold
from plantilla.llm.words import Words
from plantilla.operators.skew import lookup_join
from plantilla.workspace import materialize

# Unit vectors are quantized to multiples of this step so that dot products are exact regardless of summation order.
_QUANTIZATION_STEP = 2.0**-24
_NEIGHBOURS_SCHEMA = (
    "nearest array<struct<example: long, similarity: double, label: int>>"
)


class TermCounts(NamedTuple):
    """Sparse term frequencies: each text's distinct ``terms``, as indices into ``hashes``, and their ``counts``."""

    hashes: np.ndarray
    terms: Ragged
    counts: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "TermCounts":
        word_hashes = Words.terms(column).hashes()
        term_ids, hashes = pd.factorize(word_hashes.values.view(np.int64), sort=True)
        keys = np.sort(word_hashes.owners() << 32 | term_ids)
        run_starts = find_run_starts(keys)
        terms = Ragged.of_owners(
            keys[run_starts] & 0xFFFFFFFF, keys[run_starts] >> 32, word_hashes.n_rows
        )
        return cls(hashes, terms, np.diff(run_starts, append=len(keys)))


class _TermWeighting(NamedTuple):
    """TF-IDF weighting with per-term boosts. Document frequency defaults to 1 and the boost defaults to ``base``."""

    n_documents: int
    frequencies: HashTable
    emphases: HashTable
    base: float

    def unit_vectors(self, term_counts: TermCounts) -> tuple[np.ndarray, np.ndarray]:
        """Return the L2-normalized term weights and each text's squared norm before normalization."""
        idf = 1 + np.log(
            (self.n_documents + 1) / (self.frequencies.get(term_counts.hashes, 1) + 1)
        )
        weights = (idf * self.emphases.get(term_counts.hashes, self.base))[
            term_counts.terms.values
        ]
        weights *= 1 + np.log(term_counts.counts)
        squared_norms = term_counts.terms.sums(weights**2)
        quantized = np.rint(
            weights
            / (np.sqrt(squared_norms) * _QUANTIZATION_STEP).repeat(
                term_counts.terms.lengths
            )
        )
        return (np.maximum(quantized, 1) * _QUANTIZATION_STEP).astype(
            np.float32
        ), squared_norms


class ExampleIndex:
    """A broadcast index over ``examples``, a size-bounded DataFrame with ``doc_id``, ``text`` and ``label``.

    Document frequencies come from ``corpus``. ``boosts`` maps a term's ``hash`` to its ``emphasis``; all other terms
    use ``base_boost``. The index is only valid while the intermediate results stored by ``persist`` exist.
    """

    def __init__(
        self,
        examples: DataFrame,
        corpus: DataFrame,
        boosts: DataFrame,
        base_boost: float,
        block_size: int,
        persist: Callable,
    ):
        n_documents, self._keep = corpus.count(), persist
        self._frequencies = persist(
            count_hashes(
                corpus.select("text"),
                _document_frequencies,
                "text",
                256 * n_documents,
                2,
            )
        )
        broadcast_freqs = self._frequencies
        self._floor = broadcast_count_threshold(self._frequencies)
        if self._floor:
            required = map_chunks(
                examples,
                lambda chunk: [TermCounts.of(chunk["text"]).hashes],
                "hash long",
            )
            required = broadcast_freqs.join(
                required.union(boosts.select("hash")), "hash", "left_semi"
            )
            broadcast_freqs = (
                broadcast_freqs.where(col("count") >= self._floor)
                .union(required)
                .distinct()
            )
        tables = HashTable.of(broadcast_freqs, "count"), HashTable.of(
            boosts, "emphasis"
        )
        self._weighting = _TermWeighting(n_documents, *tables, base_boost)

        example_table = examples.select("doc_id", "label", "text").toArrow()
        example_table = example_table.sort_by(
            [("doc_id", "ascending"), ("text", "ascending")]
        )
        term_counts = TermCounts.of(example_table["text"])
        weights, _ = self._weighting.unit_vectors(term_counts)
        index = BlockMaxIndex.build(
            term_counts.terms, weights, len(term_counts.hashes), block_size
        )
        metadata = (
            term_counts.hashes,
            example_table["doc_id"].to_numpy(),
            example_table["label"].to_numpy(),
        )
        self._shared = corpus.sparkSession.sparkContext.broadcast(
            (*map(tuple, (index, *tables)), *metadata)
        )

    def search(self, docs: DataFrame, k: int) -> DataFrame:
        """Return a materialized DataFrame of each ``doc_id`` and its ``k`` ``nearest`` examples with a shared term."""
        broadcast, has_all_freqs, (n_documents, _, _, base_boost) = (
            self._shared,
            not self._floor,
            self._weighting,
        )

        def search_chunk(chunk: pa.RecordBatch) -> Columns:
            index, frequencies, boosts, hashes, ids, labels = broadcast.value
            weighting = _TermWeighting(
                n_documents, HashTable(*frequencies), HashTable(*boosts), base_boost
            )
            term_counts = TermCounts.of(chunk["text"])
            weights, squared_norms = weighting.unit_vectors(term_counts)
            term_ids = HashTable(hashes, np.arange(len(hashes))).get(
                term_counts.hashes, -1
            )[term_counts.terms.values]
            terms = Ragged(term_ids, term_counts.terms.offsets).where(term_ids >= 0)
            top_k, cosines = BlockMaxIndex(*index).nearest(
                terms, weights[term_ids >= 0], k
            )
            fields = {
                "example": ids[top_k.values],
                "similarity": np.minimum(cosines, 1),
                "label": labels[top_k.values],
            }
            columns = [chunk["doc_id"], _to_struct_lists(fields, top_k.offsets)]
            return (
                columns
                if has_all_freqs
                else [
                    *columns,
                    squared_norms,
                    _pack_unlisted_terms(term_counts, weighting),
                ]
            )

        queries = docs.select("doc_id", "text")
        if has_all_freqs:
            return materialize(
                map_chunks(queries, search_chunk, f"doc_id long, {_NEIGHBOURS_SCHEMA}"),
                "neighbours",
            )
        correction_schema = (
            "square double, unlisted array<struct<hash: long, repeats: long>>"
        )
        results = map_chunks(
            queries,
            search_chunk,
            f"doc_id long, {_NEIGHBOURS_SCHEMA}, {correction_schema}",
        )
        results = self._keep(results.withColumn("row", monotonically_increasing_id()))
        return materialize(self._at_true_length(results), "neighbours")

    def _at_true_length(self, results: DataFrame) -> DataFrame:
        def weight(doc_freq: Column) -> Column:
            idf = 1 + log((self._weighting.n_documents + 1) / (doc_freq + 1))
            return (1 + log("repeats")) * idf * self._weighting.base

        terms = lookup_join(
            results.select("row", inline("unlisted")),
            self._frequencies,
            ["hash"],
            ["row"],
        )
        excess = terms.groupBy("row").agg(
            F.sum(weight(lit(1)) ** 2 - weight(col("count")) ** 2).alias("excess")
        )
        scale = sqrt(col("square") / (col("square") - coalesce("excess", lit(0.0))))

        def rescale(neighbour: Column) -> Column:
            return neighbour.withField(
                "similarity", least(neighbour.similarity * scale, lit(1.0))
            )

        return results.join(excess, "row", "left").select(
            "doc_id", transform("nearest", rescale).alias("nearest")
        )


def _document_frequencies(chunk: pa.RecordBatch) -> Columns:
    """Return each term's hash and its document frequency within the chunk."""
    hashes, terms, _ = TermCounts.of(chunk["text"])
    n_negative = np.searchsorted(hashes, 0)
    return np.roll(hashes.view(np.uint64), -n_negative), np.roll(
        np.bincount(terms.values), -n_negative
    )


def _pack_unlisted_terms(
    term_counts: TermCounts, weighting: _TermWeighting
) -> pa.Array:
    is_unlisted = (weighting.frequencies.get(term_counts.hashes, 0) == 0)[
        term_counts.terms.values
    ]
    terms = term_counts.terms.where(is_unlisted)
    return _to_struct_lists(
        {
            "hash": term_counts.hashes[terms.values],
            "repeats": term_counts.counts[is_unlisted],
        },
        terms.offsets,
    )


def _to_struct_lists(fields: dict[str, np.ndarray], offsets: np.ndarray) -> pa.Array:
    return Ragged(
        pa.StructArray.from_arrays(list(fields.values()), list(fields)), offsets
    ).to_lists()
