"""Filter out documents that are too short, too repetitive, or outliers for their language and source.

Typical text statistics vary by language and source, and low-quality documents would skew the sample mean and
covariance. Each cohort therefore gets a minimum covariance determinant (MCD) estimate over a few transformed text
statistics, and documents are scored by their Mahalanobis distance from it. Everything runs in Spark SQL, without
Python workers.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    expr,
    inline,
    lit,
    sqrt,
    struct,
    when,
)

from plantilla.llm.corpus import (
    drop_documents,
    group_key,
    make_lookup_join,
    stored_steps,
    texts,
)
from plantilla.llm.covariance import (
    N_STARTS,
    chi_squared_quantile,
    fit_robust_covariance,
    shrink_estimates,
    squared_mahalanobis_distance,
)
from plantilla.llm.text_statistics import text_statistics
from plantilla.workspace import materialize


@dataclass(frozen=True)
class QualityRules:
    """Configuration for the rule-based quality filter.

    ``features`` pairs SQL expressions over the text statistics with a minimum standard deviation. Most prose has no
    symbols or duplicate lines, so without that floor a single occurrence would give an infinite distance. Estimates are
    fitted on the central ``share`` of each cohort, and the outlier threshold is the ``confidence`` quantile of the
    chi-squared distribution.

    Small cohorts give unreliable estimates, so each is shrunk towards the estimate for all documents with the same
    first ``cohort_by`` value (the language, by default). The shrinkage weight is 0.5 at ``prior_size`` documents and
    negligible at three times that size. Languages are never pooled, so a language with only one or two documents has
    no outliers.

    The repetition features are divided by the smoothed non-repeated fraction, so they are unbounded. In a cohort
    without repetition, about 40% repeated lines or words is enough to reach the threshold.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    cohort_by: tuple[str, ...] = ("lang", "source")
    prior_size: int = 20
    share: float = 0.75
    confidence: float = 0.9999
    features: tuple[tuple[str, float], ...] = (
        ("ln(word_chars / n_words)", 0.08),
        ("sqrt(n_symbols / n_words)", 0.08),
        ("sqrt(n_capitals / word_chars)", 0.08),
        (
            "sqrt(n_dup_lines / n_lines) * (n_lines + 1) / (n_lines - n_dup_lines + 1)",
            0.2,
        ),
        (
            "sqrt(n_repeat_words / n_words) * (n_words + 1) / (n_words - n_repeat_words + 1)",
            0.2,
        ),
    )


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``doc_id``, the :func:`text_statistics` counts, ``base_failed``, ``kept`` and ``distance`` for each row.

    A document fails the base rules if it is too short (including null or empty text) or too repetitive. It then has a
    null distance and is excluded from fitting. A null language or source is treated as a distinct value. Duplicate rows
    are all counted, long texts are not truncated, and documents tied on distance from an estimate get equal weight in
    the next iteration.
    """
    parent_cohort = concat(lit("all of "), group_key(rules.cohort_by[0])).alias("wider")
    texts_df = texts(docs, group_key(*rules.cohort_by).alias("cohort"), parent_cohort)
    stats_df = texts_df.select(
        "doc_id", "cohort", "wider", inline(array(text_statistics(col("text"))))
    )
    too_short = col("n_words") < max(rules.min_words, 1)
    base_failed = too_short | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * col("n_words")
    )
    feature_cols = {
        f"x{index}": when(~col("base_failed"), F.round(expr(feature), 3))
        for index, (feature, _) in enumerate(rules.features)
    }
    with stored_steps(docs.sparkSession, "quality") as checkpoint:
        features_df = checkpoint(
            stats_df.withColumn("base_failed", base_failed).withColumns(feature_cols)
        )
        valid_df = features_df.where(~col("base_failed"))
        cohort_sizes = checkpoint(valid_df.groupBy("cohort", "wider").count())
        join_on_cohort = make_lookup_join(
            2 * N_STARTS * cohort_sizes.count(), ["cohort"], ["doc_id", *feature_cols]
        )
        points = valid_df.select(
            "doc_id", explode(array("cohort", "wider")).alias("cohort"), *feature_cols
        )
        raw_estimates = checkpoint(
            fit_robust_covariance(
                points,
                [min_std for _, min_std in rules.features],
                rules.share,
                join_on_cohort,
                checkpoint,
            )
        )

        priors = raw_estimates.select(
            col("cohort").alias("wider"), struct("*").alias("prior")
        )
        with_priors = make_lookup_join(raw_estimates.count(), ["wider"], ["cohort"])(
            raw_estimates.join(cohort_sizes, "cohort"), priors
        )
        shrinkage = 0.5 ** (col("count") / rules.prior_size) ** 2
        estimates = checkpoint(
            shrink_estimates(
                with_priors.withColumn("pull", shrinkage), len(feature_cols)
            )
        )
        squared_distance = squared_mahalanobis_distance(len(feature_cols))
        passes_rules = ~col("base_failed") & (
            squared_distance
            <= chi_squared_quantile(rules.confidence, len(feature_cols))
        )
        result_df = join_on_cohort(features_df, estimates, "left").select(
            *stats_df.drop("cohort", "wider").columns,
            "base_failed",
            passes_rules.alias("kept"),
            sqrt(squared_distance).alias("distance"),
        )
        return materialize(result_df, "quality_verdicts")


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Drop documents that fail the quality rules, preserving all columns.

    Rows with the same ID, including a null ID, are kept or dropped together.
    """
    return drop_documents(docs, evaluate_quality(docs, rules).where(~col("kept")))
