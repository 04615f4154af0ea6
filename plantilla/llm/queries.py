"""Jobs that take ``(spark, data_dir)`` and apply an operator to the ``documents`` table in that directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
    transform,
)

from plantilla.llm.collocations import mine_collocations
from plantilla.llm.corpus import read_table, resolve_tokenizer_path
from plantilla.llm.decontamination import find_contamination
from plantilla.llm.language_model import PieceModel, score_likelihood
from plantilla.llm.licenses import scan_licenses
from plantilla.llm.mixing import cycled_weights, plan_mix
from plantilla.llm.near_duplicates import cluster_near_duplicates
from plantilla.llm.quality_classifier import score_quality
from plantilla.llm.quality_rules import evaluate_quality
from plantilla.llm.secret_scan import BASE_RULES, scan_secrets
from plantilla.llm.substrings import remove_repeated_passages
from plantilla.llm.token_store import read_token_store, write_token_store
from plantilla.llm.toxicity import score_toxicity
from plantilla.operators.joins import join_null_safe
from plantilla.workspace import make_scratch_path

SOURCE_WEIGHTS = cycled_weights(1, 2, 3)
PIECE_VOCABULARY = "piece_bpe_32k.model"
TOKENIZER = "byte_bpe_50k.json"

# DuckDB reference query for repeated_passages. Not designed to scale.
REPEATED_PASSAGES_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), numbered AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT doc_id, place, word, CASE WHEN count(*) OVER ahead = 35 THEN string_agg(word, ' ') OVER ahead END AS spelled
    FROM numbered
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
), counted AS (
    SELECT doc_id, place, word, count(spelled) OVER (PARTITION BY spelled) > 1 AS repeats FROM windows
), covered AS (
    SELECT doc_id, place, word,
        bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN 34 PRECEDING AND CURRENT ROW) AS removed
    FROM counted
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM split LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""

# DuckDB reference query for top_collocations. Not designed to scale.
TOP_COLLOCATIONS_SQL = r"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(unnest(regexp_split_to_array(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]'
    )), '[^\x20\x09]+') AS words
    FROM documents
), places AS (
    SELECT lang, words, generate_subscripts(words, 1) AS place FROM pieces
), counts AS (
    SELECT lang, words[place:place + size - 1] AS words, count(*) AS f
    FROM places JOIN range(1, 6) sizes(size) ON place + size - 1 <= len(words)
    GROUP BY ALL
    HAVING count(*) >= 100
), candidates AS (
    SELECT *, array_to_string(words, ' ') AS phrase FROM counts WHERE len(words) > 1
), cuts AS (
    SELECT *, unnest(range(1, len(words))) AS k
    FROM candidates c
    WHERE NOT EXISTS (
        FROM candidates longer
        WHERE longer.lang = c.lang AND len(longer.words) > len(c.words) AND longer.f >= c.f
            AND contains(' ' || longer.phrase || ' ', ' ' || c.phrase || ' ')
    )
), scored AS (
    SELECT c.lang, phrase, c.f AS a, head.f AS l, rest.f AS r, n,
        (1000::HUGEINT * c.f * n // (head.f::HUGEINT * rest.f))::BIGINT AS score
    FROM cuts c
    JOIN counts head ON head.lang = c.lang AND head.words = c.words[:k]
    JOIN counts rest ON rest.lang = c.lang AND rest.words = c.words[k + 1:]
    JOIN (SELECT lang, count(*) AS n FROM places GROUP BY lang) totals ON totals.lang = c.lang
    QUALIFY row_number() OVER (PARTITION BY c.lang, phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank, * EXCLUDE (lang)
FROM scored
QUALIFY rank <= 2000
"""


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return cluster_near_duplicates(_read_documents(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the words to sample per document, with source weights 1, 2, 3, 1, ... and the corpus size as the budget."""
    return plan_mix(_read_documents(spark, data_dir), SOURCE_WEIGHTS).drop("budget")


def lattice_likelihood(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Compute each document's log10 probability using piece scores trained on 80% of the documents."""
    model = PieceModel.from_sentencepiece(
        resolve_tokenizer_path(PIECE_VOCABULARY, tokenizer_dir)
    )
    return score_likelihood(
        _read_documents(spark, data_dir), model, held_out=_in_fold(1)
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 35-word passages and return per-document word counts and a SHA-256 of the remaining text."""
    deduplicated_df = remove_repeated_passages(_read_documents(spark, data_dir))
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def license_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses declared in each document."""
    return scan_licenses(_read_documents(spark, data_dir))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the quality rules."""
    return evaluate_quality(_read_documents(spark, data_dir)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "distance"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic, training on 80% of the labels."""
    scores = score_toxicity(
        _read_documents(spark, data_dir),
        _read_training_labels(spark, data_dir, "toxic"),
    )
    return _with_predictions(scores, 0.5, "evidence")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, training on 80% of the labels."""
    scores = score_quality(
        _read_documents(spark, data_dir),
        _read_training_labels(spark, data_dir, "quality"),
    )
    return _with_predictions(scores, 0.3, "margin")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain ``benchmark`` items, with the matching item IDs and the maximum containment.

    Returns one row per input row. Rows with the same ID, including a null ID, get the union of their matches. If the
    benchmark is empty, no document is flagged.
    """
    docs = _read_documents(spark, data_dir)
    matches = find_contamination(
        docs, read_table(spark, data_dir, "benchmark")
    ).groupBy("doc_id")
    matches = matches.agg(
        sort_array(collect_set("item_id")).alias("items"),
        F.max("containment").alias("containment"),
    )
    return join_null_safe(docs.select("doc_id"), matches, ["doc_id"], "left").select(
        "doc_id",
        col("containment").isNotNull().alias("contaminated"),
        coalesce("containment", lit(0.0)).alias("containment"),
        coalesce("items", array().cast("array<long>")).alias("benchmark_items"),
    )


def token_checksums(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to a token store, then read it back and return a checksum per document."""
    return stored_token_checksums(
        _read_documents(spark, data_dir), output, tokenizer_dir
    )


def stored_token_checksums(
    docs: DataFrame, output: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write ``docs`` to a token store at ``output`` or a shared scratch path, and checksum each stored document."""
    output = output or make_scratch_path(docs.sparkSession, "tokens")
    write_token_store(docs, output, resolve_tokenizer_path(TOKENIZER, tokenizer_dir))
    tokens_df = read_token_store(docs.sparkSession, output)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans as ``kind:start:end``, with counts and a digest of the base rule matches."""
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return scan_secrets(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top collocations per language.

    ``a`` is the phrase count, ``l`` and ``r`` are the counts of its left and right parts, and ``n`` is the total word
    count for the language.
    """
    short_names = {"count": "a", "left_count": "l", "right_count": "r", "n_words": "n"}
    return mine_collocations(_read_documents(spark, data_dir)).withColumnsRenamed(
        short_names
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def _in_fold(fold: int) -> Column:
    return coalesce(crc32(col("doc_id").cast("string")) % 5 == fold, lit(False))


def _read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    return (
        read_table(spark, data_dir, "labels")
        .where(~_in_fold(0))
        .select("doc_id", col(label_col).alias("label"))
    )


def _with_predictions(
    scores: DataFrame, threshold: float, detail_col: str
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scores.select(
        "doc_id", _in_fold(0).alias("held_out"), "score", predicted, detail_col
    )
