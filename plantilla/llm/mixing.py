"""Weighted source mixing using hash-based sampling.

Every document in a source is included once per full epoch of the source's target. The remainder is sampled by keeping
documents whose hash is at most a threshold. The threshold comes from histograms of word counts by hash, so documents
are never sorted or ranked. The hash is independent of the budget, so a smaller mix is a subset of every larger one.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    floor,
    get,
    least,
    lit,
    shiftright,
    shiftrightunsigned,
    size,
    struct,
    try_divide,
    when,
    xxhash64,
)

from plantilla.llm.corpus import (
    group_key,
    make_lookup_join,
    stored_steps,
    texts,
    split_on_whitespace,
)
from plantilla.operators.joins import union_all
from plantilla.operators.ranking import add_global_row_number
from plantilla.workspace import materialize

_HASH_BITS = 60
_BITS_PER_LEVEL = 12

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
Weights = Callable[[DataFrame], DataFrame]


def named_weights(weights: Mapping[str | None, float], default: float = 0.0) -> Weights:
    """Assign weights by source name, using ``default`` for unlisted sources."""
    weight_col = lit(default)
    for name, value in weights.items():
        weight_col = when(col("source").eqNullSafe(name), value).otherwise(weight_col)
    return lambda sources: sources.withColumn("weight", weight_col)


def cycled_weights(*weights: float) -> Weights:
    """Assign ``weights`` round-robin to the sources, ordered by code point with nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        numbered = add_global_row_number(sources, [asc_nulls_last("source")], "place")
        return numbered.withColumn(
            "weight", get(lit(list(weights)), (col("place") - 1) % len(weights))
        )

    return assign_weights


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budgets: Sequence[float] = (1.0,),
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute each document's copy count for each of ``budgets``, given as fractions of the total word count.

    Returns ``doc_id``, ``size`` in words, ``source_size``, the source's ``target``, ``taken`` (words sampled),
    ``copies`` and ``budget``. Targets are capped at ``max_epochs`` times the source size, and the excess is
    redistributed to the other sources by weight. Each source ends up within half a document of its target. A null
    source is treated as a separate source, and a null text has size 0. Within a source, rows with the same id
    (including null) get the same copy count.
    """
    with stored_steps(docs.sparkSession, "mix") as checkpoint:
        word_count = size(split_on_whitespace("text")).cast("long").alias("size")
        doc_sizes = texts(docs, "source").select(
            "doc_id", "source", word_count, *_sampling_columns(seed)
        )
        doc_sizes = materialize(doc_sizes, "sizes")
        source_plan, join = _plan_source_sampling(
            doc_sizes, weights, budgets, max_epochs, checkpoint
        )
    plan = (
        join(doc_sizes, source_plan)
        .withColumn("copies", _copy_count())
        .withColumn("taken", col("copies") * col("size"))
    )
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "budget"
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Resample ``docs`` to the copy counts of :func:`plan_mix`, keeping all columns. Rows are only filtered or repeated."""
    with stored_steps(docs.sparkSession, "mix") as checkpoint:
        word_count = size(split_on_whitespace("text")).cast("long").alias("size")
        doc_sizes = checkpoint(
            texts(docs, "source").select("source", word_count, *_sampling_columns(seed))
        )
        source_plan, join = _plan_source_sampling(
            doc_sizes, weights, [budget], max_epochs, checkpoint
        )
    joined = join(
        docs.select(struct("*").alias("row"), *_sampling_columns(seed)), source_plan
    )
    return joined.select(
        "row", explode(array_repeat(lit(0), _copy_count().cast("int")))
    ).select("row.*")


def _sampling_columns(seed: int) -> list[Column]:
    id_hash = xxhash64(lit(seed), col("doc_id").cast("long"))
    return [
        group_key("source").alias("key"),
        shiftrightunsigned(id_hash, 64 - _HASH_BITS).alias("hash"),
    ]


def _copy_count() -> Column:
    return col("epochs") + (col("hash") <= col("threshold")).cast("long")


def _plan_source_sampling(
    doc_sizes: DataFrame,
    weights: Weights,
    budgets: Sequence[float],
    max_epochs: int,
    checkpoint: Callable,
) -> tuple[DataFrame, Callable[..., DataFrame]]:
    """Return ``target``, ``epochs`` and ``threshold`` per source and budget, and a function to join them to documents."""
    sources = weights(
        checkpoint(
            doc_sizes.groupBy("key", "source").agg(F.sum("size").alias("source_size"))
        )
    )
    sources = checkpoint(
        sources.select("key", "source_size", col("weight").cast("double"))
    )
    n_sources, total_words, min_weight = sources.agg(
        count("*"), F.sum("source_size"), F.min("weight")
    ).first()
    if min(*budgets, min_weight or 0) < 0:
        raise ValueError("Weights and budgets cannot be negative")
    join = make_lookup_join(n_sources * len(budgets), ["key"], ["hash"])

    targets = union_all(
        sources.withColumns(
            {
                "budget": lit(float(budget)),
                "target": _target(sources, budget * (total_words or 0), max_epochs),
            }
        )
        for budget in set(budgets)
    )
    epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
    targets = targets.withColumn("epochs", epochs)
    remainder = (col("target") - col("epochs") * col("source_size")).alias("wanted")
    thresholds = _find_hash_thresholds(
        doc_sizes,
        targets.select("key", "budget", remainder).where("wanted > 0"),
        join,
        checkpoint,
    )
    source_plan = targets.join(thresholds, ["key", "budget"], "left").fillna(
        {"threshold": -1}
    )
    return materialize(source_plan.drop("weight"), "mix_cuts"), join


def _target(sources: DataFrame, budget: float, max_epochs: int) -> Column:
    """Compute targets by water-filling: raise the words per unit of weight until uncapped sources absorb the excess."""
    cap = col("source_size").cast("double") * max_epochs
    words_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = col("weight") * words_per_weight > cap
        n_capped, capped_words, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return least(col("weight") * words_per_weight, cap)
        words_per_weight = (budget - capped_words) / uncapped_weight
        prev_n_capped = n_capped


def _find_hash_thresholds(
    doc_sizes: DataFrame,
    quotas: DataFrame,
    join: Callable[..., DataFrame],
    checkpoint: Callable,
) -> DataFrame:
    """Find the hash threshold that samples ``wanted`` words for each ``key`` and ``budget``.

    Each level builds a histogram of word counts over the next bits of the hash, restricted to the bucket where the
    cumulative sum reaches ``wanted``. The search ends at a bucket with a single hash, which is included unless that
    moves the total further from the target.
    """
    rows = doc_sizes.select("key", "hash", "size")
    boundaries = quotas.withColumn("prefix", lit(0))
    results = []
    for shift in range(_HASH_BITS - _BITS_PER_LEVEL, -1, -_BITS_PER_LEVEL):
        histogram = rows.groupBy("key", shiftright("hash", shift).alias("bucket")).agg(
            F.sum("size").alias("words"),
            F.min("hash").alias("low"),
            F.max("hash").alias("high"),
        )
        histogram = histogram.withColumn(
            "prefix", shiftright("bucket", _BITS_PER_LEVEL)
        )
        preceding_words = F.sum("words").over(
            Window.partitionBy("key", "budget").orderBy("bucket")
        ) - col("words")
        cutoff_buckets = histogram.join(boundaries, ["key", "prefix"]).withColumn(
            "wanted", col("wanted") - preceding_words
        )
        cutoff_buckets = checkpoint(
            cutoff_buckets.where("wanted > 0 AND wanted <= words").drop("prefix")
        )
        threshold = when(2 * col("wanted") >= col("words"), col("high")).otherwise(
            col("low") - 1
        )
        results.append(
            cutoff_buckets.where("low = high").select(
                "key", "budget", threshold.alias("threshold")
            )
        )
        unresolved = cutoff_buckets.where("low < high")
        if unresolved.isEmpty():
            break
        boundaries = unresolved.select(
            "key", "budget", "wanted", col("bucket").alias("prefix")
        )
        unresolved_buckets = unresolved.groupBy("key").agg(
            collect_set("bucket").alias("open")
        )
        in_unresolved_bucket = array_contains("open", shiftright("hash", shift))
        rows = checkpoint(
            join(rows, unresolved_buckets).where(in_unresolved_bucket).drop("open")
        )
    return union_all(results)
