"""Rating prediction from feedback text.

The opening word is the strongest predictor of the rating, so it provides the base score. The other words add naive
Bayes evidence, with a weight that is tuned on a validation split and may be 0.
Both are stored as DataFrames and joined in Spark, so the vocabulary is never truncated.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_union,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    lit,
    log,
    map_from_arrays,
    pmod,
    struct,
    substring_index,
    when,
    xxhash64,
    zeroifnull,
)

from plantilla.functions.text import row_digest, words
from plantilla.models import is_held_out
from plantilla.operators.skew import lookup_join
from plantilla.plans.cleansed import is_rated
from plantilla.schemas import LOAD_ORDER, RATINGS
from plantilla.sources.tables import Tables
from plantilla.workspace import Scratch, materialize

WORD_WEIGHTS = (0.0, 0.1, 0.2, 0.4, 0.7, 1.0)

_TEXT_COLUMN = "feedback_ultimo_mes"
_OPENING_MARKER = "^"
# Smoothing pseudocount added to each word, distributed across the ratings by their class priors.
_WORD_PRIOR = 20
# Evidence is stored as fixed-point integers so that sums do not depend on aggregation order.
_FIXED_POINT_SCALE = 1_000_000
_RATING_INDICES = range(len(RATINGS))


@dataclass(frozen=True)
class RatingModel:
    """Rating classifier. ``terms`` maps each ``term`` to its ``evidence`` per rating; ``shares`` holds class priors."""

    terms: DataFrame
    shares: tuple[float, ...]
    word_weight: float = 0.0

    def predict(self, reviews: DataFrame) -> DataFrame:
        """Add a ``predicted`` rating based only on the feedback. Load order must be unique in ``reviews``."""
        preds = self.weigh(reviews, LOAD_ORDER).select(
            LOAD_ORDER, self.best(self.word_weight).alias("predicted")
        )
        return reviews.join(preds, LOAD_ORDER)

    def weigh(self, reviews: DataFrame, *keys: str) -> DataFrame:
        """Return the ``opening`` evidence and the summed ``words`` evidence for each text identified by ``keys``."""
        term_evidence = lookup_join(
            reviews.select(*keys, explode(_extract_terms()).alias("term")),
            self.terms,
            ["term"],
            keys,
            "left",
        )
        is_opening = col("term").startswith(_OPENING_MARKER)

        def sum_if(condition: Column) -> Column:
            return array(
                *(F.sum(when(condition, col("evidence")[i])) for i in _RATING_INDICES)
            )

        return term_evidence.groupBy(*keys).agg(
            sum_if(is_opening).alias("opening"), sum_if(~is_opening).alias("words")
        )

    def best(self, word_weight: float) -> Column:
        """Select the most likely rating from :meth:`weigh` output. Unseen openings and ties use the class priors."""
        candidates = [
            struct(
                coalesce(col("opening")[i], _log(lit(prior)))
                + word_weight * zeroifnull(col("words")[i]),
                lit(prior),
                lit(rating).alias("rating"),
            )
            for i, (rating, prior) in enumerate(zip(RATINGS, self.shares))
        ]
        return array_max(array(*candidates))["rating"]


def fit_rating_model(rated: DataFrame) -> RatingModel:
    """Train on reviews that have a valid rating. Duplicate texts become one example weighted by frequency."""
    with Scratch(rated.sparkSession, "ratings") as scratch:
        counts = array(
            *(count_if(col("rendimiento") == rating) for rating in RATINGS)
        ).alias("counts")
        examples = scratch.keep(
            rated.groupBy(_TEXT_COLUMN)
            .agg(counts)
            .withColumn("example", row_digest(_TEXT_COLUMN))
        )
        is_validation = pmod(xxhash64("example"), lit(4)) == 0
        model = _fit_from_counts(examples.where(~is_validation))
        model = RatingModel(scratch.keep(model.terms), model.shares)
        scored = model.weigh(examples.where(is_validation), "example", "counts")
        rating_counts = map_from_arrays(lit(list(RATINGS)), "counts")
        hits = scored.agg(
            *(
                zeroifnull(F.sum(rating_counts[model.best(weight)]))
                for weight in WORD_WEIGHTS
            )
        ).first()
        # Use a nonzero word weight only if it beats the opening-only baseline by more than sampling noise.
        best_hits = max(hits) if max(hits) > hits[0] + hits[0] ** 0.5 / 2 else hits[0]
        refit = _fit_from_counts(examples)
        return RatingModel(
            materialize(refit.terms, "rating_terms"),
            refit.shares,
            WORD_WEIGHTS[tuple(hits).index(best_hits)],
        )


def suggest_ratings(reviews: DataFrame) -> DataFrame:
    """Predict ratings for reviews without a valid one, and for the holdout set to allow evaluation."""
    is_train = is_rated() & ~is_held_out()
    scored = fit_rating_model(reviews.where(is_train)).predict(reviews.where(~is_train))
    return scored.select(
        LOAD_ORDER, "rendimiento", is_rated().alias("held_out"), "predicted"
    )


def _fit_from_counts(examples: DataFrame) -> RatingModel:
    """Estimate the evidence per rating: log conditional probability for openings, and log lift for words."""
    counts = [zeroifnull(F.sum(col("counts")[i])) for i in _RATING_INDICES]
    totals = examples.agg(*counts).first()
    priors = tuple(
        (total + 0.01) / (sum(totals) + 0.01 * len(totals)) for total in totals
    )
    is_opening = col("term").startswith(_OPENING_MARKER)
    pseudocount = when(is_opening, 1).otherwise(_WORD_PRIOR)
    evidence = [
        _log(
            (count + pseudocount * prior)
            / (sum(counts) + pseudocount)
            / when(is_opening, 1.0).otherwise(prior)
        )
        for count, prior in zip(counts, priors)
    ]
    by_term = examples.select(
        explode(_extract_terms()).alias("term"), "counts"
    ).groupBy("term")
    return RatingModel(by_term.agg(array(*evidence).alias("evidence")), priors)


def _log(value: Column) -> Column:
    return F.round(log(value) * _FIXED_POINT_SCALE).cast("long")


def _extract_terms() -> Column:
    opening = concat(
        lit(_OPENING_MARKER), substring_index(coalesce(_TEXT_COLUMN, lit("")), " ", 1)
    )
    return array_union(array(opening), words(_TEXT_COLUMN))


def rating_from_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on feedback text and predict ratings that are missing or invalid."""
    return suggest_ratings(Tables(spark, data_dir).reviews)
