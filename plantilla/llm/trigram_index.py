"""A persistent inverted index from character trigrams to documents, used to prefilter regular expression searches.

Each task indexes its input in *segments* of a few megabytes, so building the index requires no shuffle. Each row holds
the postings bitmap of one trigram in one segment. A search reads only the trigrams in its queries and partitions them
by segment, so frequent trigrams do not cause skew.
"""

from collections.abc import Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode

from plantilla.llm.batches import (
    Columns,
    chunks,
    map_partitions,
    find_run_starts,
    align_batches_by_key,
)
from plantilla.llm.corpus import filter_by_ids, texts
from plantilla.llm.ragged import Ragged
from plantilla.llm.trigram_queries import (
    SYMBOL_BITS,
    BYTE_TO_SYMBOL,
    TrigramQuery,
    trigram,
)
from plantilla.workspace import materialize

_SEGMENT_BYTES = 1 << 21
_SEGMENT_DOCUMENTS = 1024
# Sentinel trigram value for the row that stores a segment's document ids.
_DOC_IDS_SENTINEL = -1


def index_trigrams(docs: DataFrame) -> DataFrame:
    """Build an index of ``segment``, ``trigram`` and ``postings``, skipping documents with a null ``doc_id``.

    Persist the result to search it more than once. Indexes of separate document sets can be appended to each other.
    """

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in chunks(batches, "text", _SEGMENT_BYTES):
            for start in range(0, len(chunk), _SEGMENT_DOCUMENTS):
                yield _build_segment(chunk.slice(start, _SEGMENT_DOCUMENTS))

    return map_partitions(
        texts(docs).dropna(subset="doc_id"),
        index_partition,
        "segment long, trigram int, postings binary",
    )


def find_unindexed_documents(docs: DataFrame, index: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose id is not in ``index``. Index and append them for an incremental update."""
    indexed = find_candidates(index, {"all": TrigramQuery.of_pattern("")})
    return filter_by_ids(
        docs,
        materialize(indexed.select(explode("doc_ids").alias("doc_id")), "indexed"),
        "left_anti",
    )


def find_candidates(index: DataFrame, queries: Mapping[str, TrigramQuery]) -> DataFrame:
    """Return the ``doc_ids`` that satisfy each named trigram ``query``, one row per query and segment with a match."""
    query_trigrams = sorted(
        {_DOC_IDS_SENTINEL}.union(*(query.trigrams() for query in queries.values()))
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in align_batches_by_key(batches, "segment"):
            names, candidates = [], []
            for start, end in pairwise(
                [*find_run_starts(batch["segment"].to_numpy()), len(batch)]
            ):
                postings = dict(
                    zip(
                        batch["trigram"][start:end].to_pylist(),
                        batch["postings"][start:end].to_pylist(),
                    )
                )
                for name, query in queries.items():
                    if len(ids := _evaluate_query(query, postings)):
                        names.append(name)
                        candidates.append(ids)
            yield names, candidates

    index_rows = index.where(f"trigram IN ({', '.join(map(str, query_trigrams))})")
    index_rows = index_rows.repartition("segment").sortWithinPartitions("segment")
    return map_partitions(
        index_rows, search_partition, "query string, doc_ids array<long>"
    )


def _build_segment(docs: pa.RecordBatch) -> Columns:
    """Build the index rows for one segment. The segment id is a content hash, so it is stable across task retries."""
    raw = Ragged.from_bytes(docs["text"])
    ids = docs["doc_id"].to_numpy().astype("<i8")
    lead_bytes = raw.where(raw.values >> 6 != 0b10)
    symbols = np.array(BYTE_TO_SYMBOL, np.int32).take(lead_bytes.values)
    doc_indices = lead_bytes.owners()
    same_doc = doc_indices[:-2] == doc_indices[2:]
    trigrams = trigram(symbols[:-2], symbols[1:-1], symbols[2:])[same_doc]
    doc_indices = doc_indices[:-2][same_doc]

    is_present = np.zeros(1 << 3 * SYMBOL_BITS, bool)
    is_present[trigrams] = True
    vocab = np.flatnonzero(is_present)
    bitmap_size = (len(ids) + 7) // 8
    bitmaps = np.zeros(len(vocab) * bitmap_size, np.uint8)
    byte_offsets = (np.cumsum(is_present) - 1).take(trigrams) * bitmap_size + (
        doc_indices >> 3
    )
    for bit in range(8):
        bitmaps[byte_offsets[doc_indices & 7 == bit]] |= 1 << bit

    postings = Ragged.of_lengths(
        np.concatenate((ids.view(np.uint8), bitmaps)),
        [ids.nbytes] + [bitmap_size] * len(vocab),
    )
    segment_id = xxhash.xxh3_64_intdigest(
        postings.values.tobytes() + vocab.tobytes()
    ) - (1 << 63)
    return (
        np.full(len(vocab) + 1, segment_id),
        np.append(_DOC_IDS_SENTINEL, vocab),
        postings.to_bytes(),
    )


def _evaluate_query(query: TrigramQuery, postings: Mapping[int, bytes]) -> np.ndarray:
    ids = np.frombuffer(postings[_DOC_IDS_SENTINEL], "<i8")
    match_mask = query.evaluate(
        lambda gram: int.from_bytes(postings.get(gram, b""), "little"),
        (1 << len(ids)) - 1,
    )
    bitmap = np.frombuffer(match_mask.to_bytes((len(ids) + 7) // 8, "little"), np.uint8)
    return ids[np.flatnonzero(np.unpackbits(bitmap, bitorder="little"))]
