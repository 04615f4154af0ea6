"""Near-duplicate detection using Order MinHash (Marçais et al., 2019), verified by banded alignment.

Two texts are *linked* if their word-level edit similarity, ``1 - edits / longer length``, meets a threshold. Case and
punctuation are ignored. A *class* is a connected component of the link graph, identified by its lowest document id.

1. Deduplicate texts with identical word sequences, regardless of the number of copies.
2. Compute several sketches per text. Each holds the few lowest shingles under one random permutation, in text order.
   Shingles are labeled with their occurrence number, so sketches are sensitive to both repetition and reordering.
3. Bucket texts by sketch and align each with the shortest text in the bucket, its *pivot*. This is linear in the bucket
   size and connects a group of near-duplicates of any size.
4. Search buckets that still span several classes for the few pairs that could merge two of them, using bitmaps and, in
   large buckets, a prefix filter. Align these pairs too, so other texts in a bucket cannot cause a link to be missed.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    min_by,
    monotonically_increasing_id,
    shiftleft,
    shiftrightunsigned,
    some,
    struct,
    to_json,
    when,
    xxhash64,
)

from plantilla.llm.alignment import edit_distances, edit_distance_lower_bounds
from plantilla.llm.batches import Columns, map_chunks
from plantilla.llm.components import lowest_connected
from plantilla.llm.corpus import filter_by_ids, stored_steps, texts
from plantilla.llm.crowds import find_cross_class_links
from plantilla.llm.ragged import Ragged
from plantilla.llm.sieve import Sieve
from plantilla.llm.tallies import count_packed_hashes
from plantilla.llm.words import (
    Words,
    combine_hashes,
    occurrence_numbers,
    permutation_multipliers,
    scramble,
    shingles,
)
from plantilla.operators.skew import HotKeys, lookup_join
from plantilla.workspace import materialize

_MAX_RANKED_SHINGLES = 1 << 22

Materializer = Callable[[DataFrame], DataFrame]


class SketchConfig(NamedTuple):
    """A family of ``count`` sketches over shingles of ``shingle_words`` words, for texts of up to ``max_words`` words."""

    count: int
    shingle_words: int
    max_words: float = math.inf


@dataclass(frozen=True)
class OrderMinHashConfig:
    """Configuration for near-duplicate detection.

    Texts that share a fraction ``j`` of their shingles in the same order collide on a sketch with probability
    ``j ** sampled``, and one collision makes them candidates. Editing every fifth word changes all five-word shingles,
    so shorter shingles are sketched too. The false negative rate is then near zero for scattered edits and 2% in that
    worst case. ``tile_texts`` limits how many texts a task compares per bucket or prefix word, and does not affect the
    resulting classes.
    """

    similarity: float = 0.8
    sampled: int = 2
    sketches: tuple[SketchConfig, ...] = (
        SketchConfig(32, 5),
        SketchConfig(64, 3),
        SketchConfig(48, 2, max_words=40),
    )
    tile_texts: int = 512

    def sketch(self, shingle_hashes: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
        """Return the ``sampled`` lowest occurrence-labeled shingles under each permutation, in text order."""
        occurrences = occurrence_numbers(shingle_hashes)
        labeled_hashes = (
            shingle_hashes ^ scramble(occurrences)
            if occurrences.any()
            else shingle_hashes
        )
        hashes32 = labeled_hashes.astype(np.uint32)
        block_size = max(1, _MAX_RANKED_SHINGLES // len(labeled_hashes))
        min_positions = np.empty((len(multipliers), self.sampled), np.int64)
        for start in range(0, len(multipliers), block_size):
            ranks = multipliers[start : start + block_size, None] * hashes32
            for i in range(self.sampled):
                positions = min_positions[start : start + block_size, i] = ranks.argmin(
                    axis=1
                )
                ranks[np.arange(len(ranks)), positions] = np.iinfo(np.uint32).max
        min_positions.sort(axis=1)
        return labeled_hashes[min_positions]

    def max_edits(self, max_lengths: np.ndarray) -> np.ndarray:
        return (max_lengths * (1 - self.similarity) + 1e-9).astype(np.int64)

    def are_linked(self, left: Ragged, right: Ragged) -> np.ndarray:
        limits = self.max_edits(np.maximum(left.lengths, right.lengths))
        return (
            edit_distances(
                left,
                right,
                np.where(edit_distance_lower_bounds(left, right) <= limits, limits, -1),
            )
            >= 0
        )


def cluster_near_duplicates(
    docs: DataFrame, config: OrderMinHashConfig = OrderMinHashConfig()
) -> DataFrame:
    """Return one row per ``doc_id`` with its ``class_id`` and ``is_duplicate`` (false for the lowest id in a class).

    Texts are sketched and aligned without truncation. Texts too short to allow an edit match only texts with the same
    words, and texts without letters or digits match only identical ones. Null and empty texts form one class. Rows that
    share an id are treated as one document with the links of all its texts. Rows with a null id cannot be assigned to a
    class and are excluded.
    """
    valid_docs = texts(docs).where(col("doc_id").isNotNull())
    with stored_steps(docs.sparkSession, "near_duplicates") as checkpoint:
        # Sketches and word sequences dominate intermediate storage, so release each as soon as it has been used.
        with stored_steps(docs.sparkSession, "sketches") as temp_checkpoint:
            sketches = temp_checkpoint(
                _compute_sketches(valid_docs, config).withColumn(
                    "row", monotonically_increasing_id()
                )
            )
            exact_duplicates = checkpoint(_find_exact_duplicates(sketches))
            distinct_sketches = filter_by_ids(
                sketches, exact_duplicates, "left_anti", "row"
            )
            members = checkpoint(
                _find_bucket_collisions(distinct_sketches, config, temp_checkpoint)
            )
        with stored_steps(docs.sparkSession, "pivots") as temp_checkpoint:
            pairs = temp_checkpoint(_pair_with_pivots(members, config))
            paired_ids = temp_checkpoint(
                pairs.select(explode(array("src", "dst")).alias("doc_id")).distinct()
            )
            links = _verify_pairs(
                pairs,
                temp_checkpoint(
                    _hash_word_sequences(filter_by_ids(valid_docs, paired_ids))
                ),
                config,
            )
            links = checkpoint(exact_duplicates.select("src", "dst").unionByName(links))
        classes = lowest_connected(links, checkpoint)

        unresolved = checkpoint(
            _find_mixed_bucket_members(members, classes, config, checkpoint)
        )
        if not unresolved.isEmpty():
            candidates = checkpoint(
                _hash_word_sequences(filter_by_ids(valid_docs, unresolved)).join(
                    unresolved, "doc_id"
                )
            )
            if not (
                links := checkpoint(
                    find_cross_class_links(candidates, config, checkpoint)
                )
            ).isEmpty():
                classes = lowest_connected(
                    links.unionByName(classes.toDF("src", "dst")), checkpoint
                )

        assignments = _with_class_ids(valid_docs.select("doc_id").distinct(), classes)
        return materialize(
            assignments.withColumn("is_duplicate", col("class_id") != col("doc_id")),
            "classes",
        )


def drop_near_duplicates(
    docs: DataFrame, config: OrderMinHashConfig = OrderMinHashConfig()
) -> DataFrame:
    """Deduplicate ``docs`` to one row per class, choosing the lowest id, then the lowest text.

    All columns are preserved. Rows with a null id belong to no class and are always kept.
    """
    deduped = filter_by_ids(
        docs, cluster_near_duplicates(docs, config).where("is_duplicate"), "left_anti"
    )
    repeated_ids = materialize(
        docs.groupBy("doc_id").count().where("count > 1 AND doc_id IS NOT NULL"),
        "repeated_ids",
    )
    if repeated_ids.isEmpty():
        return deduped
    tiebreaker = to_json(struct("*").dropFields("text"))
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy("text", tiebreaker)
    )
    ranked = filter_by_ids(deduped, repeated_ids).select(
        struct("*").alias("row"), row_number.alias("place")
    )
    return (
        ranked.where("place = 1")
        .select("row.*")
        .unionByName(filter_by_ids(deduped, repeated_ids, "left_anti"))
    )


def _compute_sketches(docs: DataFrame, config: OrderMinHashConfig) -> DataFrame:
    """Return each text's ``doc_id``, word-sequence ``digest``, ``n_words`` and sketch ``buckets`` as packed hashes."""
    family_ends = np.cumsum([family.count for family in config.sketches])
    family_multipliers = np.split(
        permutation_multipliers(family_ends[-1]), family_ends[:-1]
    )

    def sketch_batch(batch: pa.RecordBatch) -> Columns:
        words = Words.terms(batch["text"]).hashes()
        contents = zip(words.rows(), Ragged.from_bytes(batch["text"]).rows())
        digests = [
            xxhash.xxh3_128_digest(hashes if len(hashes) else raw)
            for hashes, raw in contents
        ]
        keys, row_ids = [], []
        for (count, shingle_words, max_words), multipliers in zip(
            config.sketches, family_multipliers
        ):
            rows = np.flatnonzero(
                (words.lengths >= shingle_words) & (words.lengths <= max_words)
            )
            sketches = [
                config.sketch(row, multipliers)
                for row in shingles(words.take(rows), shingle_words).rows()
            ]
            sketches = np.array(sketches, np.uint64).reshape(-1, config.sampled)
            keys.append(
                combine_hashes(
                    [np.tile(multipliers, len(rows)).astype(np.uint64), *sketches.T]
                )
            )
            row_ids.append(rows.repeat(count))
        order = np.argsort(row_ids := np.concatenate(row_ids), kind="stable")
        buckets = Ragged.of_owners(
            np.concatenate(keys)[order], row_ids[order], len(batch)
        )
        return batch["doc_id"], digests, words.lengths, buckets.to_bytes()

    return map_chunks(
        docs, sketch_batch, "doc_id long, digest binary, n_words long, buckets binary"
    )


def _find_exact_duplicates(sketches: DataFrame) -> DataFrame:
    """Return the ``row`` and id (``src``) of each duplicate word sequence, and the id of its first occurrence (``dst``)."""
    groups = sketches.groupBy("digest").agg(
        F.min("row").alias("first"), min_by("doc_id", "row").alias("dst")
    )
    rows = sketches.select("digest", "row", col("doc_id").alias("src"))
    return (
        lookup_join(rows, groups, ["digest"], ["row"])
        .where("row > first")
        .select("row", "src", "dst")
    )


def _find_bucket_collisions(
    sketches: DataFrame, config: OrderMinHashConfig, checkpoint: Materializer
) -> DataFrame:
    """Return one row per text and non-singleton bucket, with the bucket's ``size`` and its shortest text as ``pivot``.

    Most buckets are singletons. Hashes are counted while still packed, and an approximate membership filter drops
    singletons before they are exploded into rows.
    """
    n_sketches = sketches.count() * sum(family.count for family in config.sketches)
    shared_buckets = checkpoint(count_packed_hashes(sketches, "buckets", n_sketches))
    bucket_filter = sketches.sparkSession.sparkContext.broadcast(
        Sieve.of(shared_buckets, shared_buckets.count()).bits
    )

    def explode_shared_buckets(batch: pa.RecordBatch) -> Columns:
        buckets = Ragged.from_bytes(batch["buckets"], np.uint64)
        buckets = buckets.where(Sieve(bucket_filter.value).may_hold(buckets.values))
        return *(
            batch[name].take(buckets.owners()) for name in ("doc_id", "n_words")
        ), buckets.values.view(np.int64)

    members = checkpoint(
        map_chunks(
            sketches,
            explode_shared_buckets,
            "doc_id long, n_words long, bucket long",
            "buckets",
        )
    )
    shortest_first = shiftleft("n_words", 32) + shiftrightunsigned(
        xxhash64("doc_id"), 32
    )
    buckets = members.groupBy("bucket").agg(
        F.count("*").alias("size"),
        min_by("doc_id", shortest_first).alias("pivot"),
        F.min("n_words").alias("pivot_words"),
    )
    return lookup_join(members, buckets.where("size > 1"), ["bucket"], ["doc_id"])


def _hash_word_sequences(docs: DataFrame) -> DataFrame:
    """Return each ``doc_id`` with its ``words`` encoded as 32-bit hashes."""

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        hashes = Words.terms(batch["text"]).hashes()
        return (
            batch["doc_id"],
            Ragged(hashes.values.astype(np.uint32), hashes.offsets).to_bytes(),
        )

    encoded = map_chunks(docs, encode_batch, "doc_id long, words binary")
    return (
        encoded
        if docs.groupBy("doc_id").count().where("count > 1").isEmpty()
        else encoded.distinct()
    )


def _pair_with_pivots(members: DataFrame, config: OrderMinHashConfig) -> DataFrame:
    similar_in_length = col("pivot_words") + 1 > col("n_words") * config.similarity
    return (
        members.where(similar_in_length)
        .selectExpr("doc_id AS src", "pivot AS dst")
        .where("src <> dst")
        .distinct()
    )


def _verify_pairs(
    pairs: DataFrame, sequences: DataFrame, config: OrderMinHashConfig
) -> DataFrame:
    """Filter materialized (``src``, ``dst``) candidate pairs to those that meet the edit similarity threshold."""

    def verify_batch(batch: pa.RecordBatch) -> Columns:
        linked = config.are_linked(
            *(
                Ragged.from_bytes(batch[name], np.uint32)
                for name in ("src_words", "dst_words")
            )
        )
        return batch["src"].filter(linked), batch["dst"].filter(linked)

    joined = pairs.join(sequences.toDF("src", "src_words"), "src")
    hot_keys = HotKeys.measure(pairs, ["dst"])
    joined = lookup_join(
        joined, sequences.toDF("dst", "dst_words"), ["dst"], ["src"], hot=hot_keys
    )
    return map_chunks(joined, verify_batch, "src long, dst long", by="src_words")


def _with_class_ids(df: DataFrame, classes: DataFrame) -> DataFrame:
    return df.join(classes, "doc_id", "left").withColumn(
        "class_id", coalesce("class_id", "doc_id")
    )


def _find_mixed_bucket_members(
    members: DataFrame,
    classes: DataFrame,
    config: OrderMinHashConfig,
    checkpoint: Materializer,
) -> DataFrame:
    """Return one row per text that shares a bucket with a text from another class and has not been aligned with it.

    ``buckets`` lists such buckets that fit in one tile, and ``is_crowded`` flags texts that are in a larger one.
    """
    non_pivots = members.where("size > 2 AND doc_id <> pivot").select(
        "doc_id", "bucket", "size"
    )
    non_pivots = checkpoint(_with_class_ids(non_pivots, classes))
    mixed_buckets = (
        non_pivots.groupBy("bucket")
        .agg((F.min("class_id") < F.max("class_id")).alias("is_mixed"))
        .where("is_mixed")
    )
    by_doc = lookup_join(
        non_pivots, mixed_buckets, ["bucket"], ["doc_id"], "left_semi"
    ).groupBy("doc_id", "class_id")
    fits_tile = col("size") <= config.tile_texts
    return by_doc.agg(
        collect_set(when(fits_tile, col("bucket"))).alias("buckets"),
        some(~fits_tile).alias("is_crowded"),
    )
