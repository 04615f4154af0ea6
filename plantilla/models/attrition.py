"""Employee attrition risk model."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, avg, coalesce, col, count, lit, log

from plantilla.models import NotConvergedError, is_held_out
from plantilla.operators.joins import join_sources
from plantilla.operators.skew import lookup_join
from plantilla.plans.cleansed import keep_first_row_per_email, has_left
from plantilla.plans.mart import build_mart
from plantilla.plans.reviews import verdict
from plantilla.schemas import KEY, RATINGS, VERDICTS
from plantilla.sources.tables import Tables
from plantilla.workspace import materialize

_MAX_ITERATIONS = 500


def label_mart(
    employees: DataFrame, assignments: DataFrame, reviews: DataFrame, changes: DataFrame
) -> DataFrame:
    """Build the mart with a ``held_out`` flag and a ``has_left`` label, true if the change feed records an exit."""
    split = keep_first_row_per_email(employees).select(
        KEY, is_held_out().alias("held_out")
    )
    exits = (
        changes.where(has_left()).select(KEY, lit(True).alias("has_left")).distinct()
    )
    mart = build_mart(employees, assignments, reviews)
    return join_sources(mart, [split, exits], KEY, "left").fillna(False, "has_left")


def score_attrition(labeled_mart: DataFrame) -> DataFrame:
    """Predict each employee's attrition probability with a logistic regression fitted on the training split.

    The features are tenure, hours, rating, feedback verdict, and salary relative to the job title's average.
    """
    input_cols = (
        "puesto",
        "sueldo",
        "antiguedad",
        "horas_trabajadas",
        "rendimiento",
        verdict().alias("verdict"),
    )
    employees = materialize(
        labeled_mart.select(KEY, "has_left", "held_out", *input_cols), "people"
    )
    base_cols = [KEY, "has_left", "held_out"]
    n_train, base_rate = (
        employees.where("NOT held_out")
        .agg(count("*"), avg(col("has_left").cast("int")))
        .first()
    )
    if base_rate in (None, 0, 1):
        return employees.select(*base_cols, lit(base_rate or 0.0).alias("risk"))

    avg_salaries = (
        employees.where("NOT held_out")
        .groupBy("puesto")
        .agg(avg("sueldo").alias("usual_sueldo"))
    )
    examples = lookup_join(
        employees, avg_salaries, ["puesto"], [KEY], "left", nulls_match=True
    )
    examples = examples.select(
        *base_cols,
        col("has_left").cast("double").alias("label"),
        _build_features().alias("features"),
    )
    estimator = LogisticRegression(
        regParam=1 / n_train, standardization=False, maxIter=_MAX_ITERATIONS, tol=1e-5
    )
    model = estimator.fit(examples.where("NOT held_out"))
    if model.summary.totalIterations >= _MAX_ITERATIONS:
        raise NotConvergedError(
            f"The attrition model was still improving after {_MAX_ITERATIONS} iterations"
        )
    return model.transform(examples).select(
        *base_cols, vector_to_array("probability")[1].alias("risk")
    )


def _build_features() -> Column:
    """Build the feature vector. Numeric features get roughly unit scale so one penalty also suits the indicators."""
    log_salary_ratio = coalesce(log(col("sueldo") / col("usual_sueldo")), lit(0.0))
    numeric_features = [
        col("antiguedad") / 5,
        col("horas_trabajadas") / 50,
        log_salary_ratio * 10,
    ]
    indicators = [col("rendimiento").eqNullSafe(rating) for rating in RATINGS]
    indicators += [col("verdict").eqNullSafe(category) for category in VERDICTS]
    return array_to_vector(
        array(
            *numeric_features, *[indicator.cast("double") for indicator in indicators]
        )
    )


def attrition_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an attrition model on past exits and score every employee in the mart."""
    tables = Tables(spark, data_dir)
    return score_attrition(label_mart(*tables.sources.values(), tables.changes))
