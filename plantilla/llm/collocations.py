"""Mine collocations per language: phrases whose parts occur together far more often than expected by chance."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    make_valid_utf8,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    split,
    struct,
    when,
    xxhash64,
)

from plantilla.llm.corpus import make_lookup_join, stored_steps, texts
from plantilla.llm.prefix_free import find_frequent_phrases, build_parse_dictionary
from plantilla.operators.skew import lookup_join
from plantilla.workspace import materialize

UNKNOWN_LANGUAGE = "und"

_PHRASE_KEYS = ["lang", "phrase"]
_RANKED_PER_TASK = 1 << 20


@dataclass(frozen=True)
class CollocationConfig:
    """Collocation mining settings. ``chunk_words``, the mean chunk length of the parse, does not affect results.

    A candidate has 2 to ``max_words`` words and at least ``min_count`` occurrences. It is dropped if a longer candidate
    contains it and has at least ``absorbed_percent`` of its count. The ``top`` best phrases per language are returned.
    """

    max_words: int = 5
    min_count: int = 100
    absorbed_percent: int = 100
    top: int = 2000
    chunk_words: int = 48


def mine_collocations(
    docs: DataFrame, config: CollocationConfig = CollocationConfig()
) -> DataFrame:
    """Return the top-ranked collocations for each language.

    The output columns are ``lang``, ``rank`` (1-based), ``phrase``, ``count``, ``left_count``, ``right_count``,
    ``n_words`` and ``score``.

    Texts are ASCII-lowercased and split into segments at ``.,;:!?`` and line breaks. Phrases never span segments, and
    overlapping occurrences all count. Each two-way split of a phrase scores ``1000 * count * n_words / (left_count *
    right_count)``, computed exactly and rounded down, where ``n_words`` is the language's total word count. A phrase
    takes its minimum score, with ties going to the earliest split. Phrases rank by score, then count, then UTF-8 order.

    A null ``lang`` becomes ``und``. Null and empty texts contribute nothing, long texts are not truncated, and
    duplicate rows all count, regardless of id. Other columns are ignored. With no candidates, the result is empty.
    """
    language = coalesce(
        make_valid_utf8(col("lang").cast("string")), lit(UNKNOWN_LANGUAGE)
    ).alias("lang")
    with stored_steps(docs.sparkSession, "collocations") as checkpoint:
        dictionary = checkpoint(
            build_parse_dictionary(
                texts(docs, language), config.max_words - 1, config.chunk_words
            )
        )
        totals = checkpoint(
            dictionary.groupBy("lang").agg(
                F.sum(col("owned") * col("frequency")).alias("n_words")
            )
        )
        counts = checkpoint(
            find_frequent_phrases(
                dictionary, config.max_words, config.min_count, checkpoint
            )
        )
        candidates = counts.withColumn("words", split("phrase", " ")).where(
            size("words") > 1
        )
        candidates = _drop_subsumed_phrases(candidates, config)
        candidates = checkpoint(
            make_lookup_join(totals.count(), ["lang"], ["phrase"])(candidates, totals)
        )
        top_phrases = _top_per_language(
            _score_candidates(candidates, counts, checkpoint),
            config.top,
            candidates.count(),
        )
        columns = (
            "lang",
            "rank",
            "phrase",
            "count",
            "left_count",
            "right_count",
            "n_words",
            "score",
        )
        return materialize(top_phrases.select(*columns), "collocations")


def _subphrase(start: Column | int, length: Column | int) -> Column:
    return array_join(F.slice("words", start, length), " ")


def _drop_subsumed_phrases(
    candidates: DataFrame, config: CollocationConfig
) -> DataFrame:
    phrase_length = size("words")
    subphrase_cols = [
        when(
            (phrase_length > length) & (phrase_length >= offset + length),
            _subphrase(offset + 1, length),
        )
        for length in range(2, config.max_words + 1)
        for offset in range(config.max_words - length + 1)
    ]
    subphrases = candidates.select(
        "lang", explode(array_compact(array(*subphrase_cols))).alias("phrase"), "count"
    )
    superphrase_counts = subphrases.groupBy(*_PHRASE_KEYS).agg(
        F.max("count").alias("longer")
    )
    not_subsumed = col("longer").isNull() | (
        100 * col("longer") < config.absorbed_percent * col("count")
    )
    return (
        candidates.join(superphrase_counts, _PHRASE_KEYS, "left")
        .where(not_subsumed)
        .drop("longer")
    )


def _score_candidates(
    candidates: DataFrame, counts: DataFrame, checkpoint: Callable
) -> DataFrame:
    """Score each candidate by its lowest-scoring split. Common words skew the join key, so the lookup is salted."""
    split_pos = col("cut")
    group_cols = [*_PHRASE_KEYS, "count", "n_words"]
    splits = candidates.withColumn("cut", explode(sequence(lit(1), size("words") - 1)))
    sides = posexplode(
        array(_subphrase(1, split_pos), _subphrase(split_pos + 1, size("words")))
    ).alias("side", "part")
    part_counts = counts.select(
        "lang", col("phrase").alias("part"), col("count").alias("part_count")
    )
    parts = lookup_join(
        checkpoint(splits.select(*group_cols, "cut", sides)),
        part_counts,
        ["lang", "part"],
        ["phrase"],
    )
    left_count, right_count = (
        F.max(when(col("side") == side, col("part_count"))) for side in (0, 1)
    )
    splits = parts.groupBy(*group_cols, "cut").agg(
        left_count.alias("left_count"), right_count.alias("right_count")
    )
    score = expr(
        "(count::decimal(38) * n_words * 1000) DIV (left_count::decimal(38) * right_count)"
    ).alias("score")
    min_split = F.min(struct(score, "cut", "left_count", "right_count")).alias(
        "weakest"
    )
    return splits.groupBy(*group_cols).agg(min_split).select(*group_cols, "weakest.*")


def _top_per_language(scored: DataFrame, top: int, n_scored: int) -> DataFrame:
    """Return the ``top`` phrases per language, ranking within hash buckets first to limit the rows sorted per task."""

    def take_top(df: DataFrame, *partition_cols: Column) -> DataFrame:
        window = Window.partitionBy("lang", *partition_cols).orderBy(
            desc("score"), desc("count"), "phrase"
        )
        return df.withColumn("rank", row_number().over(window).cast("long")).where(
            col("rank") <= top
        )

    while n_scored > max(_RANKED_PER_TASK, 4 * top):
        n_buckets = n_scored // max(_RANKED_PER_TASK, 4 * top) + 1
        scored = take_top(scored, pmod(xxhash64("phrase"), lit(n_buckets)))
        n_scored = n_buckets * top
    return take_top(scored)
