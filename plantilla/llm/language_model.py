"""Score documents by their marginal likelihood under a unigram model of subword pieces (Kudo, 2018).

Each text is split into words, lowercased (ASCII only) and terminated with an end token. Each word is prefixed with a
space. The probability of a text is the product of its piece probabilities, summed over all segmentations under an
existing vocabulary. Pieces never cross word boundaries, so the sum is computed once per distinct word in the corpus.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    octet_length,
)
from sentencepiece import SentencePieceProcessor

from plantilla.llm.batches import Columns, chunks, map_chunks, map_partitions
from plantilla.llm.corpus import stored_steps, texts
from plantilla.llm.lattice import Lattice, PieceTrie
from plantilla.llm.ragged import Ragged
from plantilla.llm.words import Words
from plantilla.operators.skew import lookup_join
from plantilla.workspace import materialize

# The end token is counted and looked up like any word. The empty string cannot collide with a real word.
_END_TOKEN = ""
_SUM_COLUMNS = ("n_known", "base_score", "score")
_SMOOTHING = 0.5
_MAX_COMMON_WORD_BYTES = 64
_MAX_PENDING_WORDS = 1_000_000
_TEXT_CHUNK_BYTES = 1 << 22
_LATTICE_CHUNK_BYTES = 1 << 18


@dataclass(frozen=True)
class PieceModel:
    """Subword pieces as bytes, with natural log probabilities in ``scores``. The last score is for the end token."""

    pieces: list[bytes]
    scores: np.ndarray

    @classmethod
    def from_sentencepiece(cls, path: str | Path) -> "PieceModel":
        """Load a SentencePiece model, adding every single byte as a fallback so that any word can be segmented.

        Unigram model scores are already log probabilities. BPE model scores are merge ranks, which are converted to
        probabilities using Zipf's law.
        """
        processor = SentencePieceProcessor(model_file=str(path))
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        ids = [
            piece_id
            for piece_id in range(len(processor))
            if not any(check(piece_id) for check in special_checks)
        ]
        scores = np.array(
            [processor.get_score(piece_id) for piece_id in ids], np.float64
        )
        if np.array_equal(scores, np.round(scores)):
            scores = -np.log(np.argsort(np.argsort(-scores, kind="stable")) + 10.0)
        vocab = {
            processor.id_to_piece(piece_id).replace("▁", " ").encode(): score
            for piece_id, score in zip(ids, scores)
        }
        vocab = {bytes([byte]): scores.min() for byte in range(256)} | vocab
        vocab = {
            piece: score for piece, score in vocab.items() if b" " not in piece[1:]
        }
        scores = np.array([*vocab.values(), np.median(scores)])
        return cls(list(vocab), scores - np.logaddexp.reduce(scores))

    def refitted(self, counts: np.ndarray) -> "PieceModel":
        """Return a model with the same pieces and smoothed probabilities estimated from ``counts``."""
        return replace(
            self,
            scores=np.log(counts + _SMOOTHING) - np.log((counts + _SMOOTHING).sum()),
        )


def score_likelihood(
    docs: DataFrame,
    model: PieceModel,
    held_out: Column,
    em_steps: int = 2,
    common_words: int = 500_000,
) -> DataFrame:
    """Score every document, training on those where ``held_out`` is false or null.

    ``score`` is the log10 probability under ``model`` after ``em_steps`` iterations of expectation maximisation on the
    training words. Training updates the scores but never the vocabulary. ``base_score`` is a baseline from a word-level
    model with add-half smoothing. The other columns are ``doc_id``, ``held_out``, ``n_tokens`` (words plus the end
    token), ``n_known`` (tokens seen in training), ``train_tokens`` and per-token ``perplexity``. An empty text has only
    the end token. If there are no training documents, the model's original scores are used.

    At most ``common_words`` words are broadcast and the rest are joined. This affects the plan but not the result.
    """
    corpus = texts(docs, coalesce(held_out, lit(False)).alias("held_out"))
    with stored_steps(docs.sparkSession, "likelihood") as persist:
        word_counts = persist(_count_words(corpus))
        train_words = word_counts.where("trained > 0")
        n_tokens, n_distinct = train_words.agg(
            coalesce(F.sum("trained"), lit(0)), count("*")
        ).first()
        for _ in range(em_steps if n_tokens else 0):
            model = model.refitted(_expected_counts(train_words, model))
        base_score = log10(
            (col("trained") + _SMOOTHING) / (n_tokens + _SMOOTHING * (n_distinct + 1))
        )
        is_known = (col("trained") > 0).cast("double")
        lexicon = persist(
            _score_words(word_counts, model).withColumns(
                {"base_score": base_score, "n_known": is_known}
            )
        )
        scored_docs = materialize(
            _sum_over_words(corpus, lexicon, common_words, persist), "likelihoods"
        )
    return scored_docs.select(
        "doc_id",
        "held_out",
        "n_tokens",
        col("n_known").cast("long"),
        lit(n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        F.pow(lit(10.0), -col("score") / col("n_tokens")).alias("perplexity"),
    )


def _tokenize_chunk(chunk: pa.RecordBatch) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return all words in a chunk plus one end token per text, along with each token's row index."""
    words = Words.split(pc.ascii_lower(chunk["text"]))
    end_tokens = pa.repeat(pa.scalar(_END_TOKEN, pa.large_string()), len(chunk))
    rows = np.arange(len(chunk))
    return pa.concat_arrays(
        [words.strings(), end_tokens]
    ).dictionary_encode(), np.append(rows.repeat(words.counts), rows)


def _count_words(docs: DataFrame) -> DataFrame:
    """Count each ``word`` across all documents (``total``) and across the training documents (``trained``)."""

    def merge_counts(tables: list[pa.Table]) -> Iterator[Columns]:
        sums = (
            pa.concat_tables(tables)
            .group_by("word", use_threads=False)
            .aggregate([("n", "sum"), ("t", "sum")])
        )
        return (
            (batch["word"], batch["n_sum"], batch["t_sum"])
            for batch in sums.to_batches()
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        pending = []
        for chunk in chunks(batches, "text", _TEXT_CHUNK_BYTES):
            tokens, row_idx = _tokenize_chunk(chunk)
            codes = tokens.indices.to_numpy()
            is_train = ~chunk["held_out"].to_numpy(zero_copy_only=False)
            train_counts = np.bincount(
                codes[is_train[row_idx]], minlength=len(tokens.dictionary)
            )
            pending.append(
                pa.table(
                    {
                        "word": tokens.dictionary,
                        "n": np.bincount(codes),
                        "t": train_counts,
                    }
                )
            )
            if sum(map(len, pending)) > _MAX_PENDING_WORDS:
                yield from merge_counts(pending)
                pending = []
        if pending:
            yield from merge_counts(pending)

    partial_counts = map_partitions(
        docs, count_partition, "word string, total long, trained long"
    )
    return partial_counts.groupBy("word").agg(
        F.sum("total").alias("total"), F.sum("trained").alias("trained")
    )


def _iter_lattices(
    batches: Iterator[pa.RecordBatch], model: PieceModel
) -> Iterator[tuple[pa.RecordBatch, Lattice, np.ndarray]]:
    """Yield each chunk of distinct words with its lattice and an end token mask."""
    trie = None
    for chunk in chunks(batches, "word", _LATTICE_CHUNK_BYTES):
        trie = trie or PieceTrie(model.pieces)
        prefixed_words = Ragged.from_bytes(
            pc.binary_replace_slice(chunk["word"], 0, 0, " ")
        )
        yield chunk, Lattice(prefixed_words, trie), prefixed_words.lengths == 1


def _expected_counts(train_words: DataFrame, model: PieceModel) -> np.ndarray:
    def run_e_step(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(len(model.scores))
        for chunk, lattice, is_end in _iter_lattices(batches, model):
            frequencies = chunk["trained"].to_numpy()
            counts[:-1] += lattice.expected_counts(
                model.scores, np.where(is_end, 0, frequencies)
            )
            counts[-1] += frequencies[is_end].sum()
        yield np.flatnonzero(counts), counts[counts > 0]

    partial_counts = map_partitions(
        train_words.select("word", "trained"), run_e_step, "piece long, expected double"
    )
    totals = (
        partial_counts.groupBy("piece")
        .agg(F.sum("expected").alias("expected"))
        .toArrow()
    )
    return np.bincount(
        totals["piece"].to_numpy(), totals["expected"].to_numpy(), len(model.scores)
    )


def _score_words(word_counts: DataFrame, model: PieceModel) -> DataFrame:
    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk, lattice, is_end in _iter_lattices(batches, model):
            log_probs = np.where(
                is_end, model.scores[-1], lattice.log_likelihoods(model.scores)
            )
            yield *chunk.columns, log_probs / math.log(10)

    return map_partitions(
        word_counts,
        score_partition,
        "word string, total long, trained long, score double",
    )


def _collect_frequent_words(lexicon: DataFrame, limit: int) -> pa.Table:
    """Collect at most ``limit`` of the most frequent short words, using a power-of-two frequency cutoff."""
    short_words = lexicon.where(octet_length("word") <= _MAX_COMMON_WORD_BYTES)
    short_words = short_words.withColumn("octave", floor(log2("total")))
    min_bucket = math.inf
    for bucket, n_words in sorted(
        short_words.groupBy("octave").count().collect(), reverse=True
    ):
        if (limit := limit - n_words) < 0:
            break
        min_bucket = bucket
    return (
        short_words.where(col("octave") >= min_bucket)
        .select("word", *_SUM_COLUMNS)
        .toArrow()
    )


def _sum_over_words(
    docs: DataFrame, lexicon: DataFrame, common_words: int, persist: Callable
) -> DataFrame:
    """Sum the per-word metrics in ``lexicon`` for each document. Only rare words are shuffled."""
    broadcast_lexicon = docs.sparkSession.sparkContext.broadcast(
        _collect_frequent_words(lexicon, common_words).combine_chunks()
    )

    def sum_common_words(chunk: pa.RecordBatch) -> Columns:
        tokens, row_idx = _tokenize_chunk(chunk)
        word_idx = pc.index_in(
            tokens.dictionary, broadcast_lexicon.value["word"].cast(pa.large_string())
        ).fill_null(-1)
        word_idx = word_idx.to_numpy()[tokens.indices.to_numpy()]
        is_common = word_idx >= 0
        rare_idx = np.flatnonzero(word_idx < 0)
        sums = [
            np.bincount(
                row_idx[is_common],
                broadcast_lexicon.value[name].to_numpy()[word_idx[is_common]],
                len(chunk),
            )
            for name in _SUM_COLUMNS
        ]
        rare_idx = rare_idx[np.argsort(row_idx[rare_idx], kind="stable")]
        rare_words = Ragged.of_owners(
            tokens.take(rare_idx).dictionary_decode(), row_idx[rare_idx], len(chunk)
        )
        return (
            chunk["doc_id"],
            chunk["held_out"],
            np.bincount(row_idx),
            *sums,
            rare_words.to_lists(),
        )

    metric_fields = ", ".join(f"{name} double" for name in _SUM_COLUMNS)
    schema = f"doc_id long, held_out boolean, n_tokens long, {metric_fields}, rare array<string>"
    partial_sums = map_chunks(
        docs, sum_common_words, schema, chunk_bytes=_TEXT_CHUNK_BYTES
    )
    partial_sums = persist(
        partial_sums.withColumn("row", monotonically_increasing_id())
    )
    rare_metrics = lookup_join(
        partial_sums.select("row", explode("rare").alias("word")),
        lexicon,
        ["word"],
        ["row"],
    )
    rare_metrics = rare_metrics.groupBy("row").agg(
        *(F.sum(name).alias(f"rare_{name}") for name in _SUM_COLUMNS)
    )
    totals = {
        name: col(name) + coalesce(f"rare_{name}", lit(0.0)) for name in _SUM_COLUMNS
    }
    return (
        partial_sums.join(rare_metrics, "row", "left")
        .withColumns(totals)
        .select("doc_id", "held_out", "n_tokens", *_SUM_COLUMNS)
    )
