"""Rating trends and feedback text analysis.

Windows partitioned by email run on the rating history, which has at most one row per employee per day.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    col,
    count,
    count_if,
    datediff,
    desc,
    explode,
    lag,
    lit,
    month,
    substring_index,
    trunc,
    when,
    year,
)

from plantilla.functions.text import words
from plantilla.operators.ranking import top_per_group
from plantilla.plans.cleansed import dated_reviews, is_rated, rating_history, staff
from plantilla.schemas import HIGH_RATINGS, KEY, LOW_RATING, RATINGS, VERDICTS
from plantilla.sources.tables import Tables

DEFAULT_REPORT_DATE = date(2025, 12, 31)


def verdict() -> Column:
    """Extract the feedback text before the first period, or null if it is not one of the four verdicts."""
    first_sentence = substring_index("feedback_ultimo_mes", ".", 1)
    return when(first_sentence.isin(*VERDICTS), first_sentence)


def count_transitions(history: DataFrame) -> DataFrame:
    """Count transitions between consecutive ratings, with each one's share of all transitions from that rating."""
    prev_rating = lag("rendimiento").over(
        Window.partitionBy(KEY).orderBy("review_date")
    )
    transitions = history.select(
        prev_rating.alias("from_rating"), col("rendimiento").alias("to_rating")
    ).dropna()
    counts = transitions.groupBy("from_rating", "to_rating").agg(
        count("*").alias("n_transitions")
    )
    from_rating_total = F.sum("n_transitions").over(Window.partitionBy("from_rating"))
    return counts.withColumn("share", col("n_transitions") / from_rating_total)


def compute_high_rating_trend(employees: DataFrame, history: DataFrame) -> DataFrame:
    """Compute each department's share of high ratings per month and over a rolling window of three calendar months."""
    monthly_counts = (
        history.join(employees.select(KEY, "departamento"), KEY)
        .groupBy("departamento", trunc("review_date", "month").alias("month_start"))
        .agg(
            count("*").alias("n_reviews"),
            count_if(col("rendimiento").isin(*HIGH_RATINGS)).alias("n_high"),
        )
    )
    month_index = year("month_start") * 12 + month("month_start")
    rolling_window = (
        Window.partitionBy("departamento").orderBy(month_index).rangeBetween(-2, 0)
    )
    return monthly_counts.select(
        "departamento",
        "month_start",
        "n_reviews",
        (col("n_high") / col("n_reviews")).alias("share_high"),
        (
            F.sum("n_high").over(rolling_window)
            / F.sum("n_reviews").over(rolling_window)
        ).alias("share_high_3m"),
    )


def find_overdue(
    employees: DataFrame, reviews: DataFrame, as_of: date, max_days: int
) -> DataFrame:
    """Find employees with no review on or before ``as_of``, or last reviewed more than ``max_days`` days before it."""
    past_reviews = dated_reviews(reviews).where(col("review_date") <= lit(as_of))
    latest_reviews = past_reviews.groupBy(KEY).agg(
        F.max("review_date").alias("last_review")
    )
    review_status = employees.select(KEY, "departamento").join(
        latest_reviews, KEY, "left"
    )
    review_status = review_status.withColumn(
        "days_since", datediff(lit(as_of), "last_review")
    )
    return review_status.where(
        col("last_review").isNull() | (col("days_since") > max_days)
    )


def find_low_streaks(history: DataFrame, min_length: int = 2) -> DataFrame:
    """Find streaks of consecutive lowest ratings and flag those that include the employee's latest review."""
    is_low = col("rendimiento") == LOW_RATING
    # Gaps and islands: reviews in the same streak are followed by the same number of higher-rated reviews.
    latest_first_window = Window.partitionBy(KEY).orderBy(desc("review_date"))
    low_reviews = history.withColumn(
        "better_since", count_if(~is_low).over(latest_first_window)
    ).where(is_low)
    streaks = low_reviews.groupBy(KEY, "better_since").agg(
        F.min("review_date").alias("first_date"),
        F.max("review_date").alias("last_date"),
        count("*").alias("n_reviews"),
    )
    streaks = streaks.withColumn("is_ongoing", col("better_since") == 0).drop(
        "better_since"
    )
    return streaks.where(col("n_reviews") >= min_length)


def compare_verdicts(reviews: DataFrame) -> DataFrame:
    """Count reviews by verdict and rating, and flag whether their levels match. Unrecognized values become null."""
    rating = when(is_rated(), col("rendimiento"))
    counts = reviews.groupBy(verdict().alias("verdict"), rating.alias("rating")).agg(
        count("*").alias("n_reviews")
    )
    levels_match = array_position(
        lit(list(VERDICTS)), col("verdict")
    ) == array_position(lit(list(RATINGS)), col("rating"))
    return counts.withColumn("agrees", levels_match)


def rank_distinctive_words(
    reviews: DataFrame, n: int = 20, min_reviews: int = 5
) -> DataFrame:
    """Return the top ``n`` words per rating, ranked by that rating's share of the reviews containing the word.

    Each word is counted once per review.
    """
    review_words = reviews.where(is_rated()).select(
        "rendimiento",
        explode(array_distinct(words("feedback_ultimo_mes"))).alias("word"),
    )
    word_counts = review_words.groupBy("word").agg(
        count("*").alias("n_all"),
        *[count_if(col("rendimiento") == rating).alias(rating) for rating in RATINGS]
    )
    counts = word_counts.unpivot(
        ["word", "n_all"], list(RATINGS), "rendimiento", "n_reviews"
    )
    order_by = [(col("n_reviews") / col("n_all")).desc(), desc("n_reviews"), "word"]
    ranked = top_per_group(
        counts.where(col("n_reviews") >= min_reviews),
        ["rendimiento"],
        order_by,
        n,
        "word_rank",
    )
    return ranked.select("rendimiento", "word", "word_rank", "n_reviews", "n_all")


def rating_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rating transitions between each employee's consecutive reviews."""
    return count_transitions(rating_history(Tables(spark, data_dir).reviews))


def monthly_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each department's share of high ratings by month."""
    tables = Tables(spark, data_dir)
    return compute_high_rating_trend(
        staff(tables.employees), rating_history(tables.reviews)
    )


def overdue_reviews(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_REPORT_DATE,
    max_days: int = 90,
) -> DataFrame:
    """List employees who are overdue for a review."""
    tables = Tables(spark, data_dir)
    return find_overdue(staff(tables.employees), tables.reviews, as_of, max_days)


def low_rating_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find employees with the lowest rating in consecutive reviews."""
    return find_low_streaks(rating_history(Tables(spark, data_dir).reviews))


def feedback_vs_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check how often the verdict at the start of the feedback matches the rating."""
    return compare_verdicts(Tables(spark, data_dir).reviews)


def feedback_words_by_rating(
    spark: SparkSession, data_dir: str, n: int = 20
) -> DataFrame:
    """List the most distinctive feedback words for each rating."""
    return rank_distinctive_words(Tables(spark, data_dir).reviews, n)
