"""Topic discovery in review feedback.

A topic is a group of words that co-occur in reviews repeatedly, and significantly more often than expected by chance.
Counting and clustering run in Spark over all words and reviews, so there is no limit on vocabulary size.
"""

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_join,
    ceil,
    col,
    collect_list,
    collect_set,
    count_if,
    desc,
    explode,
    expr,
    flatten,
    get,
    greatest,
    inline,
    least,
    max_by,
    monotonically_increasing_id,
    posexplode,
    regexp_replace,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
    zip_with,
)

from plantilla.functions.text import words
from plantilla.operators.graphs import cluster_by_external_weight
from plantilla.operators.ranking import add_global_row_number, top_per_group
from plantilla.operators.skew import HotKeys, lookup_join
from plantilla.plans.cleansed import is_rated, staff
from plantilla.schemas import KEY, LOAD_ORDER, RATINGS, VERDICTS
from plantilla.sources.tables import Tables
from plantilla.workspace import Scratch, materialize

LABEL_WORDS = 6

_FEEDBACK_COLUMN = "feedback_ultimo_mes"
_MIN_LIFT = 1.5
_MIN_Z_SCORE = 3.0
_MAX_EXTERNAL_WEIGHT_SHARE = 0.35
_MAX_RATING_SHIFT = 0.15


def discover_topics(reviews: DataFrame, language: str = "spanish") -> DataFrame:
    """Return each ``word`` assigned to a topic, with its ``topic`` ID and the topic's ``top_words`` label.

    Topics are numbered from 1 by descending mention count. Reviews are deduplicated. Stop words, the opening
    verdict, and evaluative words that correlate with particular ratings are excluded.
    """
    texts = reviews.select(
        KEY, _FEEDBACK_COLUMN, when(is_rated(), col("rendimiento")).alias("rating")
    ).distinct()
    stop_words = StopWordsRemover.loadDefaultStopWords(language)
    with Scratch(reviews.sparkSession, "themes") as scratch:
        occurrences = scratch.keep(
            _word_occurrences(texts).where(~col("word").isin(*stop_words))
        )
        vocabulary = scratch.keep(_select_rating_neutral_words(occurrences))
        spans = scratch.keep(_word_spans_by_review(occurrences, vocabulary))
        communities = cluster_by_external_weight(
            _build_association_edges(spans, scratch),
            _MAX_EXTERNAL_WEIGHT_SHARE,
            scratch,
        )
        members = scratch.keep(
            vocabulary.join(communities.withColumnRenamed("node", "word"), "word")
        )

        top_words = top_per_group(
            members, ["community"], [desc("n"), "word"], LABEL_WORDS, "place"
        )
        sorted_words = sort_array(collect_list(struct("place", "word")))["word"]
        labels = top_words.groupBy("community").agg(
            array_join(sorted_words, ", ").alias("top_words")
        )
        sizes = members.groupBy("community").agg(F.sum("n").alias("mentions"))
        topics = add_global_row_number(
            labels.join(sizes, "community"),
            [desc("mentions"), "top_words"],
            "topic",
            scratch,
        )
        topic_words = lookup_join(members, topics, ["community"], ["word"])
        return materialize(
            topic_words.select("word", col("topic").cast("int"), "top_words"),
            "theme_words",
        )


def compute_topic_weights(
    reviews: DataFrame, employees: DataFrame, topic_words: DataFrame
) -> DataFrame:
    """Return the review count and ``weight`` per department and topic. Weights sum to 1 within each department.

    A review that mentions several topics splits its weight equally between them.
    """
    tokens = reviews.select(
        LOAD_ORDER,
        KEY,
        explode(array_distinct(words(_feedback_without_verdict()))).alias("word"),
    )
    review_topics = lookup_join(
        tokens, topic_words.select("word", "topic"), ["word"], [LOAD_ORDER]
    )
    review_topics = review_topics.groupBy(LOAD_ORDER, KEY).agg(
        collect_set("topic").alias("topics")
    )
    topic_shares = review_topics.select(
        KEY, explode("topics").alias("topic"), (1 / size("topics")).alias("part")
    )
    per_employee = topic_shares.groupBy(KEY, "topic").agg(
        F.count("*").alias("n_reviews"), F.sum("part").alias("part")
    )
    totals = (
        per_employee.join(employees.select(KEY, "departamento"), KEY)
        .groupBy("departamento", "topic")
        .agg(F.sum("n_reviews").alias("n_reviews"), F.sum("part").alias("part"))
        .join(topic_words.select("topic", "top_words").distinct(), "topic")
    )
    weight = col("part") / F.sum("part").over(Window.partitionBy("departamento"))
    return totals.select(
        "departamento", "topic", "top_words", "n_reviews", weight.alias("weight")
    )


def _feedback_without_verdict() -> Column:
    return regexp_replace(
        _FEEDBACK_COLUMN, rf"(?i)\A\s*({'|'.join(VERDICTS)})\b[.\s]*", ""
    )


def _tokenize_feedback() -> Column:
    """Tokenize the feedback into structs of ``word`` and ``sentence`` index."""

    def tokenize_sentence(sentence: Column, index: Column) -> Column:
        return transform(
            words(sentence),
            lambda word: struct(word.alias("word"), index.alias("sentence")),
        )

    return flatten(
        transform(split(_feedback_without_verdict(), r"[.!?\n]+"), tokenize_sentence)
    )


def _word_occurrences(texts: DataFrame) -> DataFrame:
    """Return one row per review and ``word`` with its ``first`` and ``last`` sentence index, without a shuffle.

    ``review`` is repeated for every word, so it is a compact numeric ID. It is nondeterministic until materialized.
    """

    def get_bounds(offset: int) -> Column:
        return F.filter(
            "placed",
            lambda token, i: ~token["word"].eqNullSafe(
                get("placed", i + offset)["word"]
            ),
        )

    def to_span(first: Column, last: Column) -> Column:
        return struct(
            first["word"].alias("word"),
            first["sentence"].alias("first"),
            last["sentence"].alias("last"),
        )

    review_id = monotonically_increasing_id().alias("review")
    length = F.length(_FEEDBACK_COLUMN).alias("length")
    tokenized = texts.select(
        review_id, length, "rating", sort_array(_tokenize_feedback()).alias("placed")
    )
    return tokenized.select(
        "review",
        "length",
        "rating",
        inline(zip_with(get_bounds(-1), get_bounds(1), to_span)),
    )


def _select_rating_neutral_words(occurrences: DataFrame) -> DataFrame:
    """Return each ``word`` with similar frequency across ratings, its review count and its ``longest`` review's ID."""
    observed = [count_if(col("rating") == label) for label in RATINGS]
    totals = occurrences.agg(*observed).first()
    n_rated = F.count("rating")
    expected = [n_rated * (count / max(sum(totals), 1)) for count in totals]
    # Add a margin for sampling noise, which matters for rare words.
    excess = [
        count - mean - _MAX_RATING_SHIFT * n_rated - 2 * sqrt(mean)
        for count, mean in zip(observed, expected)
    ]
    longest = max_by("review", "length").alias("longest")
    word_stats = occurrences.groupBy("word").agg(
        F.count("*").alias("n"), longest, greatest(*excess).alias("excess")
    )
    return word_stats.where("excess <= 0").drop("excess")


def _word_spans_by_review(occurrences: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Collect each review's vocabulary word spans into ``said``, sorted by word. Only this step shuffles words.

    ``n_beside`` counts the word itself and, if it occurs in only one sentence, the other words unique to that sentence.
    """
    spans = lookup_join(occurrences, vocabulary.drop("n"), ["word"], ["review"])
    spans = spans.select(
        "review",
        "word",
        "first",
        "last",
        (col("review") == col("longest")).alias("is_longest"),
    )
    n_same_span = F.count("*").over(Window.partitionBy("review", "first", "last"))
    spans = spans.repartition("review").withColumn(
        "n_beside", when(expr("first = last"), n_same_span).otherwise(1)
    )
    span = struct("word", "first", "last", "is_longest", "n_beside")
    return spans.groupBy("review").agg(sort_array(collect_list(span)).alias("said"))


def _count_cooccurrences(spans: DataFrame, scratch: Scratch) -> DataFrame:
    """Return word pairs that co-occur in ``n`` >= 2 reviews, with the cross-sentence count in ``apart``.

    Any such pair also co-occurs outside its first word's longest review. That review is therefore skipped during pair
    generation and only checked against pairs found elsewhere, so one very long review cannot cause a pair explosion.
    """
    exploded = spans.select("said", posexplode("said").alias("at", "a"))
    dst_span = explode(F.slice("said", col("at") + 2, size("said"))).alias("b")
    pairs = exploded.where("NOT a.is_longest").select("a", dst_span)
    cross_sentence = least("a.first", "b.first") < greatest("a.last", "b.last")
    counts = pairs.groupBy(col("a.word").alias("src"), col("b.word").alias("dst"))
    counts = scratch.keep(
        counts.agg(F.count("*").alias("n"), count_if(cross_sentence).alias("apart"))
    )

    span = struct("first", "last")
    is_match = col("b").isNotNull()
    skipped = spans.where(array_contains("said.is_longest", True)).select(
        "review", inline("said")
    )
    src_spans = skipped.where("is_longest").select(
        col("word").alias("src"), "review", span.alias("a")
    )
    joined = lookup_join(counts, src_spans, ["src"], ["dst"])
    joined = joined.join(
        skipped.select("review", col("word").alias("dst"), span.alias("b")),
        ["review", "dst"],
        "left",
    )
    totals = {
        "n": col("n") + is_match.cast("int"),
        "apart": col("apart") + (is_match & cross_sentence).cast("int"),
    }
    return scratch.keep(
        joined.withColumns(totals).where("n > 1").select("src", "dst", *totals)
    )


def _build_association_edges(spans: DataFrame, scratch: Scratch) -> DataFrame:
    """Build edges between words that co-occur more often than their frequencies predict, weighted by the excess.

    Words in a fixed phrase co-occur without indicating a topic. For words that mostly appear in multi-sentence
    reviews, only cross-sentence co-occurrences therefore count; other words fall back to all co-occurrences.
    """
    counts = _count_cooccurrences(spans, scratch)
    hot_keys = HotKeys.measure(
        counts.select(explode(array("src", "dst")).alias("word")), ["word"]
    )
    occurrences = spans.select(size("said").alias("n_said"), inline("said"))
    totals = occurrences.groupBy("word").agg(
        expr("sum(n_said - 1) AS n"), expr("sum(n_said - n_beside) AS apart")
    )
    totals, (n_total, n_cross_sentence) = scratch.keep_and_measure(
        totals, F.sum("n"), F.sum("apart")
    )
    for side, other in (("src", "dst"), ("dst", "src")):
        counts = lookup_join(
            counts,
            totals.toDF(side, f"{side}_n", f"{side}_apart"),
            [side],
            [other],
            hot=hot_keys,
        )

    use_cross_sentence = expr("4 * src_apart > src_n OR 4 * dst_apart > dst_n")
    observed = when(use_cross_sentence, col("apart")).otherwise(col("n"))
    expected = when(
        use_cross_sentence,
        col("src_apart") / (n_cross_sentence or 1) * col("dst_apart"),
    )
    expected = expected.otherwise(col("src_n") / (n_total or 1) * col("dst_n"))
    excess = observed - _MIN_LIFT * expected
    return counts.where(excess >= _MIN_Z_SCORE * sqrt(expected)).select(
        "src", "dst", ceil(excess).alias("weight")
    )


def feedback_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover topics in review feedback and compute their weights per department."""
    tables = Tables(spark, data_dir)
    return compute_topic_weights(
        tables.reviews, staff(tables.employees), discover_topics(tables.reviews)
    )
