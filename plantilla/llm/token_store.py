"""Compressed storage for training token ids, using canonical Huffman codes in independently decodable blocks.

A store is a directory of three tables. Parquet is used only as a container, so that Spark handles file commits on any
file system and retries tasks after executor loss.

- ``documents``: one row per document, in files sorted by ascending ``doc_id``. Each row has its ``shard``, its token
  ``offset`` within the shard, ``n_tokens``, the encoded ``bits``, and ``checkpoints``, the bit offset of each block.
- ``shards``: the global token offset of each shard, as ``start``.
- ``codebook``: a single row with ``block_ids`` and the code ``lengths`` by token id, from which the codes are derived.
  It is written last, so a store without it is incomplete.
"""

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

from plantilla.llm.batches import Columns, chunks, map_chunks, map_partitions
from plantilla.llm.corpus import make_lookup_join, stored_steps, texts
from plantilla.llm.huffman import HuffmanCode, code_lengths
from plantilla.llm.ragged import Ragged
from plantilla.llm.tokenizing import TextEncoder

_ENCODED_SCHEMA = "doc_id long, n_tokens long, checkpoints array<long>, bits binary"
_DOCUMENTS_SCHEMA = f"shard int, offset long, {_ENCODED_SCHEMA}"
_CODEBOOK_SCHEMA = "block_ids int, lengths binary"
_TEXT_CHUNK_BYTES = 1 << 22
_ID_CHUNK_BYTES = 1 << 19


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_path: str | Path,
    eos_id: int = 0,
    max_bits: int = 18,
    block_ids: int = 256,
) -> None:
    """Tokenize each text with the given ``tokenizers`` file, append ``eos_id``, and write a new store to ``path``.

    The Huffman code is built from corpus-wide token counts, with code lengths capped at ``max_bits``. A null or empty
    text is stored as just the EOS token. Null ``doc_id`` values sort first, and duplicates are stored adjacently in a
    deterministic order. Empty input produces a valid empty store. An existing store is never overwritten.
    """
    spark = docs.sparkSession
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    vocab_size = max(TextEncoder(definition).n_ids, eos_id + 1)
    id_dtype = np.min_scalar_type(vocab_size - 1)
    broadcast = spark.sparkContext.broadcast({"definition": definition})

    def tokenize(chunk: pa.RecordBatch) -> Columns:
        # Python workers reuse broadcast values across tasks, so storing the encoder there preserves its cache.
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = TextEncoder(broadcast.value["definition"])
        ids = broadcast.value["encoder"].encode(chunk["text"])
        ids_with_eos = np.insert(ids.values.astype(id_dtype), ids.offsets[1:], eos_id)
        return (
            chunk["doc_id"],
            Ragged.of_lengths(ids_with_eos, ids.lengths + 1).to_bytes(),
        )

    with stored_steps(spark, "token_store") as persist:
        tokenized = persist(
            map_chunks(
                texts(docs),
                tokenize,
                "doc_id long, ids binary",
                chunk_bytes=_TEXT_CHUNK_BYTES,
            )
        )
        lengths = code_lengths(
            _count_ids(tokenized, id_dtype, vocab_size), max_bits
        ).astype(np.uint8)
        _assign_shards(
            _huffman_encode(tokenized, id_dtype, lengths, block_ids)
        ).write.parquet(f"{path}/documents")

    stored_docs = spark.read.schema(_DOCUMENTS_SCHEMA).parquet(f"{path}/documents")
    shard_sizes = stored_docs.groupBy("shard").agg(F.sum("n_tokens").alias("n"))
    start = F.sum("n").over(Window.orderBy("shard")) - col("n")
    shard_sizes.select("shard", start.alias("start")).write.parquet(f"{path}/shards")
    codebook = spark.range(1, numPartitions=1).select(
        lit(block_ids), lit(lengths.tobytes())
    )
    codebook.toDF("block_ids", "lengths").write.parquet(f"{path}/codebook")


def read_token_store(
    spark: SparkSession,
    path: str,
    min_doc_id: int | None = None,
    max_doc_id: int | None = None,
) -> DataFrame:
    """Read the stored documents as ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers. Both ``doc_id`` bounds are inclusive and enable file skipping.
    """
    block_ids, lengths = (
        spark.read.schema(_CODEBOOK_SCHEMA).parquet(f"{path}/codebook").first()
    )
    codec = HuffmanCode(np.frombuffer(lengths, np.uint8), block_ids)
    docs = spark.read.schema(_DOCUMENTS_SCHEMA).parquet(f"{path}/documents")
    if min_doc_id is not None:
        docs = docs.where(col("doc_id") >= min_doc_id)
    if max_doc_id is not None:
        docs = docs.where(col("doc_id") <= max_doc_id)
    shards = spark.read.schema("shard int, start long").parquet(f"{path}/shards")
    docs = make_lookup_join(shards.count(), ["shard"], ["offset"])(docs, shards)

    def decode(chunk: pa.RecordBatch) -> Columns:
        n_tokens = chunk["n_tokens"].to_numpy()
        ids = codec.decode(
            Ragged.from_bytes(chunk["bits"]),
            Ragged.from_lists(chunk["checkpoints"]),
            n_tokens,
        )
        start = chunk["start"].to_numpy() + chunk["offset"].to_numpy()
        return (
            chunk["doc_id"],
            start,
            n_tokens,
            Ragged(ids.values.astype("<u4", copy=False), ids.offsets).to_bytes(),
        )

    return map_chunks(
        docs, decode, "doc_id long, start long, n_tokens long, ids binary", by="bits"
    )


def _count_ids(tokenized: DataFrame, id_dtype: np.dtype, vocab_size: int) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(vocab_size, np.int64)
        for chunk in chunks(batches, "ids"):
            counts += np.bincount(
                Ragged.from_bytes(chunk["ids"], id_dtype).values, minlength=vocab_size
            )
        yield np.flatnonzero(counts), counts[counts > 0]

    partial_counts = map_partitions(
        tokenized.select("ids"), count_partition, "id long, n long"
    )
    totals = partial_counts.groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(vocab_size, np.int64)
    counts[totals["id"].to_numpy()] = totals["n"].to_numpy()
    return counts


def _huffman_encode(
    tokenized: DataFrame, id_dtype: np.dtype, lengths: np.ndarray, block_ids: int
) -> DataFrame:
    codec = HuffmanCode(lengths, block_ids)

    def encode(chunk: pa.RecordBatch) -> Columns:
        ids = Ragged.from_bytes(chunk["ids"], id_dtype)
        bits, checkpoints = codec.encode(ids)
        return chunk["doc_id"], ids.lengths, checkpoints.to_lists(), bits.to_bytes()

    return map_chunks(
        tokenized, encode, _ENCODED_SCHEMA, by="ids", chunk_bytes=_ID_CHUNK_BYTES
    )


def _assign_shards(encoded: DataFrame) -> DataFrame:
    """Sort the documents and assign each a shard (its partition id) and a token offset within that shard.

    The sort runs after encoding, when the corpus is at its smallest.
    """

    def add_offsets(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        shard, offset = TaskContext.get().partitionId(), 0
        for batch in batches:
            n_tokens = batch["n_tokens"].to_numpy()
            yield np.full(len(batch), shard), offset + np.cumsum(
                n_tokens
            ) - n_tokens, *batch.columns
            offset += n_tokens.sum()

    return map_partitions(
        encoded.orderBy("doc_id", xxhash64("bits"), "n_tokens"),
        add_offsets,
        _DOCUMENTS_SCHEMA,
    )
