"""Payroll and pay equity. Inputs are typed staff or mart rows; a null department or title forms its own group."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    covar_pop,
    desc,
    get,
    grouping,
    lit,
    stddev_pop,
    try_divide,
    var_pop,
    when,
)

from plantilla.operators.histograms import gini, histogram, quantile
from plantilla.operators.ranking import top_per_group
from plantilla.operators.skew import lookup_join
from plantilla.plans.cleansed import is_rated, staff
from plantilla.plans.mart import employee_mart
from plantilla.schemas import KEY, RATINGS, TOP_RATING
from plantilla.sources.tables import Tables
from plantilla.workspace import materialize

_IQR_MULTIPLIER = 1.5


def roll_up_payroll(employees: DataFrame) -> DataFrame:
    """Roll up headcount and salaries by department and title; ``total_level`` gives each row's aggregation level."""
    level = get(
        lit(["puesto", "departamento", "total"]),
        (grouping("departamento") + grouping("puesto")),
    )
    totals = employees.rollup("departamento", "puesto").agg(
        level.alias("total_level"),
        count("*").alias("n_employees"),
        F.sum("sueldo").alias("total_sueldo"),
        avg("sueldo").alias("mean_sueldo"),
        F.min("sueldo").alias("min_sueldo"),
        F.max("sueldo").alias("max_sueldo"),
    )
    return totals.select("total_level", *totals.drop("total_level").columns)


def crosstab_ratings_by_band(mart: DataFrame) -> DataFrame:
    """Return the headcount for each rating and the top-rated share, per department and salary band."""
    rating = col("rendimiento")
    return mart.groupBy("departamento", "categoria_sueldo").agg(
        *[
            count_if(rating == label).alias("n_" + label.lower().replace(" ", "_"))
            for label in RATINGS
        ],
        count_if(~is_rated()).alias("n_other"),
        (count_if(rating == TOP_RATING) / count("*")).alias("share_muy_alto"),
    )


def describe_salaries(employees: DataFrame) -> DataFrame:
    """Compute the exact 10th, 50th and 90th salary percentiles and the Gini coefficient per department."""
    percentiles = [
        quantile("sueldo", percent / 100).alias(f"p{percent}")
        for percent in (10, 50, 90)
    ]
    by_department = histogram(employees, ["departamento"], "sueldo").groupBy(
        "departamento"
    )
    return by_department.agg(
        F.sum("n").alias("n_employees"), *percentiles, gini("sueldo").alias("gini")
    )


def rank_earners(employees: DataFrame, n: int = 10) -> DataFrame:
    """Return the ``n`` highest-paid employees in each department, breaking ties by email."""
    ranked = top_per_group(
        employees, ["departamento"], [desc("sueldo"), KEY], n, "pay_rank"
    )
    return ranked.select("departamento", "pay_rank", KEY, "nombre", "puesto", "sueldo")


def find_salary_outliers(employees: DataFrame) -> DataFrame:
    """Return employees paid more than 1.5 interquartile ranges below Q1 or above Q3 for their title."""
    employees = materialize(employees.select(KEY, "puesto", "sueldo"), "salaries")
    quartiles = histogram(employees, ["puesto"], "sueldo").groupBy("puesto")
    quartiles = quartiles.agg(
        quantile("sueldo", 0.25).alias("q1"), quantile("sueldo", 0.75).alias("q3")
    )
    salary = col("sueldo")
    q1 = col("q1")
    q3 = col("q3")
    side = when(salary < q1 - _IQR_MULTIPLIER * (q3 - q1), "low").when(
        salary > q3 + _IQR_MULTIPLIER * (q3 - q1), "high"
    )
    return (
        _join_title_stats(employees, quartiles)
        .withColumn("side", side)
        .where(col("side").isNotNull())
    )


def find_underpaid_top_performers(mart: DataFrame) -> DataFrame:
    """Return top-rated employees paid below the exact median for their title, with the shortfall."""
    columns = (KEY, "departamento", "puesto", "sueldo")
    employees = materialize(mart.select(*columns, "rendimiento"), "salaries")
    medians = histogram(employees, ["puesto"], "sueldo").groupBy("puesto")
    medians = medians.agg(quantile("sueldo", 0.5).alias("median_sueldo"))
    top_rated = _join_title_stats(
        employees.where(col("rendimiento") == TOP_RATING).select(*columns), medians
    )
    return top_rated.withColumn(
        "shortfall", col("median_sueldo") - col("sueldo")
    ).where(col("shortfall") > 0)


def regress_salary_on_tenure(employees: DataFrame) -> DataFrame:
    """Compute the least-squares slope of salary on tenure and their correlation per title; null where undefined."""
    covariance = covar_pop("sueldo", "antiguedad")
    tenure_varies, salary_varies = (
        F.min(column) < F.max(column) for column in ("antiguedad", "sueldo")
    )
    correlation = try_divide(
        covariance, stddev_pop("sueldo") * stddev_pop("antiguedad")
    )
    return employees.groupBy("puesto").agg(
        count("*").alias("n_employees"),
        avg("antiguedad").alias("mean_tenure"),
        avg("sueldo").alias("mean_sueldo"),
        when(tenure_varies, try_divide(covariance, var_pop("antiguedad"))).alias(
            "sueldo_per_year"
        ),
        when(tenure_varies & salary_varies, correlation).alias("correlation"),
    )


def fit_expected_salaries(employees: DataFrame) -> DataFrame:
    """Fit per-title intercepts and a shared tenure slope; return expected salaries and actual-to-expected ratios.

    This least-squares fit has a closed form: the slope is computed from the deviations from the title means. It
    needs one aggregation regardless of the number of titles.
    """
    employees = materialize(
        employees.select(KEY, "puesto", "sueldo", "antiguedad"), "salaries"
    )
    title_stats = employees.groupBy("puesto").agg(
        avg("sueldo").alias("mean_sueldo"),
        avg("antiguedad").alias("mean_tenure"),
        (covar_pop("sueldo", "antiguedad") * count("*")).alias("products"),
        (var_pop("antiguedad") * count("*")).alias("squares"),
    )
    (slope,) = title_stats.agg(try_divide(F.sum("products"), F.sum("squares"))).first()
    expected = col("mean_sueldo") + (col("antiguedad") - col("mean_tenure")) * (
        slope or 0.0
    )
    return _join_title_stats(employees, title_stats).select(
        *employees.columns,
        expected.alias("expected_sueldo"),
        try_divide("sueldo", expected).alias("pay_ratio"),
    )


def _join_title_stats(employees: DataFrame, title_stats: DataFrame) -> DataFrame:
    return lookup_join(
        employees, title_stats, ["puesto"], spread_by=[KEY], nulls_match=True
    )


def payroll_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report headcount and payroll by title, with department subtotals and a grand total."""
    return roll_up_payroll(staff(Tables(spark, data_dir).employees))


def rating_by_salary_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate ratings and salary bands for each department in the mart."""
    return crosstab_ratings_by_band(employee_mart(spark, data_dir))


def salary_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report exact salary percentiles and pay inequality for each department."""
    return describe_salaries(staff(Tables(spark, data_dir).employees))


def top_earners(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """List the highest-paid employees in each department."""
    return rank_earners(staff(Tables(spark, data_dir).employees), n)


def salary_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag salaries that are within the fixed bounds but are outliers for the title."""
    return find_salary_outliers(staff(Tables(spark, data_dir).employees))


def underpaid_top_performers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find top-rated employees in the mart who earn below the median for their title."""
    return find_underpaid_top_performers(employee_mart(spark, data_dir))


def pay_by_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how salary increases with tenure within each title."""
    return regress_salary_on_tenure(staff(Tables(spark, data_dir).employees))


def expected_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each employee's salary with the salary predicted from title and tenure."""
    return fit_expected_salaries(staff(Tables(spark, data_dir).employees))
