"""Per-group minimum covariance determinant (MCD) estimation in pure Spark SQL.

Implements FAST-MCD (Rousseeuw and Van Driessen, 1999) with deterministic initialization and ridge regularization. Each
concentration step refits on the fraction of a group nearest to the current estimate, reducing the determinant until
it converges. A step is a single aggregation that sums moments by group and narrow distance bin, so a group's points
are never sorted or collected, regardless of its size.
"""

import math
from collections.abc import Callable, Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    expr,
    floor,
    inline,
    least,
    lit,
    log1p,
    row_number,
)

from plantilla.operators.joins import union_all

N_STARTS = 2

_BANDS_PER_LOG_UNIT = 64
_TOLERANCE = 0.01


def fit_robust_covariance(
    points: DataFrame,
    ridge: Sequence[float],
    support_fraction: float,
    join: Callable[..., DataFrame],
    checkpoint: Callable,
) -> DataFrame:
    """Estimate the location and covariance Cholesky factor for each ``cohort`` of points ``x0``, ``x1``, ...

    ``ridge`` is the minimum standard deviation of each coordinate, which keeps the covariance nonsingular when most
    points share a value. Round the coordinates first: the median keeps a count of each distinct value. ``join`` joins
    the points to a table with ``N_STARTS`` rows per cohort, and ``checkpoint`` stores an intermediate result.
    """
    initial = checkpoint(
        _cholesky_factorize(_initial_estimates(points, range(len(ridge))), ridge)
    )
    # Fit on the nearest half first, to exclude outliers that a rough estimate would include in a larger support.
    active = checkpoint(
        _run_concentration_step(join(points, initial), ridge, 0.5).withColumn(
            "log_det", lit(math.inf)
        )
    )
    steps = []
    while not steps or not active.isEmpty():
        steps.append(
            checkpoint(
                _run_concentration_step(join(points, active), ridge, support_fraction)
            )
        )
        active = steps[-1].where(col("previous") - col("log_det") > _TOLERANCE)

    rank = row_number().over(
        Window.partitionBy("cohort").orderBy(F.round("log_det", 9), "start", "previous")
    )
    return (
        union_all(steps)
        .withColumn("place", rank)
        .where("place = 1")
        .drop("place", "start", "previous")
    )


def shrink_estimates(estimates: DataFrame, n_dimensions: int) -> DataFrame:
    """Shrink each estimate towards its ``prior`` struct, using ``pull`` as the weight of the prior.

    The result has the covariance of the mixture, so variance increases along the line between the two means.
    """

    def weighted_average_sql(template: str) -> str:
        return f"(1 - pull) * ({template.format('')}) + pull * ({template.format('prior.')})"

    dimensions = range(n_dimensions)
    moments = [f"{weighted_average_sql(f'{{0}}m{i}')} AS m{i}" for i in dimensions]
    for i, j in combinations_with_replacement(dimensions, 2):
        covariance = weighted_average_sql(
            " + ".join(f"{{0}}l{k}_{i} * {{0}}l{k}_{j}" for k in range(i + 1))
        )
        moments.append(
            f"{covariance} + pull * (1 - pull) * (m{i} - prior.m{i}) * (m{j} - prior.m{j}) AS c{i}_{j}"
        )
    return _cholesky_factorize(
        estimates.selectExpr("cohort", *moments), [0.0] * n_dimensions
    )


def squared_mahalanobis_distance(n_dimensions: int) -> Column:
    """Compute the squared Mahalanobis distance of a point joined to its estimate, using forward substitution."""
    whitened = []
    for i in range(n_dimensions):
        subtracted_terms = "".join(
            f" - l{j}_{i} * {coordinate}" for j, coordinate in enumerate(whitened)
        )
        whitened.append(f"((x{i} - m{i}{subtracted_terms}) / l{i}_{i})")
    return expr(" + ".join(f"{value} * {value}" for value in whitened))


def chi_squared_cdf(value: float, dof: int) -> float:
    """Evaluate the chi-squared CDF using the series for the regularized lower incomplete gamma function."""
    shape, half_value = dof / 2, value / 2
    return sum(
        math.exp(
            (shape + n) * math.log(half_value) - half_value - math.lgamma(shape + n + 1)
        )
        for n in range(400)
    )


def chi_squared_quantile(probability: float, dof: int) -> float:
    low, high = 0.0, 200.0 + 2 * dof
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_squared_cdf(middle, dof) < probability
            else (low, middle)
        )
    return high


def _initial_estimates(points: DataFrame, dimensions: range) -> DataFrame:
    """Return two initial estimates per cohort: the empirical mean and covariance, and the median with ridge only."""
    index_pairs = list(combinations_with_replacement(dimensions, 2))
    empirical = [f"avg(x{i}) AS m{i}" for i in dimensions] + [
        f"covar_pop(x{i}, x{j}) AS c{i}_{j}" for i, j in index_pairs
    ]
    robust = [f"median(x{i}) AS m{i}" for i in dimensions] + [
        f"0D AS c{i}_{j}" for i, j in index_pairs
    ]
    structs_sql = ", ".join(
        f"struct({start} AS start, {', '.join(fields)})"
        for start, fields in enumerate((empirical, robust))
    )
    return (
        points.groupBy("cohort")
        .agg(expr(f"array({structs_sql}) AS guesses"))
        .select("cohort", inline("guesses"))
    )


def _run_concentration_step(
    joined_points: DataFrame, ridge: Sequence[float], support_fraction: float
) -> DataFrame:
    """Refit each estimate on the nearest ``support_fraction`` of points, saving its old ``log_det`` as ``previous``."""
    dimensions = range(len(ridge))
    index_pairs = list(combinations_with_replacement(dimensions, 2))
    moments = {f"s{i}": f"x{i}" for i in dimensions} | {
        f"s{i}_{j}": f"x{i} * x{j}" for i, j in index_pairs
    }
    distance_bin = floor(
        log1p(squared_mahalanobis_distance(len(ridge))) * _BANDS_PER_LOG_UNIT
    ).alias("band")
    bins = joined_points.groupBy(
        "cohort", "start", col("log_det").alias("previous"), distance_bin
    )
    bins = bins.agg(
        count("*").alias("n"),
        *(expr(f"sum({term}) AS {name}") for name, term in moments.items()),
    )

    window = Window.partitionBy("cohort", "start")
    n_closer = F.sum("n").over(window.orderBy("band")) - col("n")
    bin_weight = least(
        lit(1.0),
        (ceil(F.sum("n").over(window) * support_fraction) - n_closer) / col("n"),
    )
    means = (
        bins.withColumn("inside", bin_weight)
        .where("inside > 0")
        .groupBy("cohort", "start", "previous")
    )
    means = means.agg(
        *(expr(f"sum(inside * {name}) / sum(inside * n) AS {name}") for name in moments)
    )
    # Trimming a normal sample underestimates its covariance by a known factor, so apply a consistency correction.
    consistency_factor = support_fraction / chi_squared_cdf(
        chi_squared_quantile(support_fraction, len(ridge)), len(ridge) + 2
    )
    covariances = [
        f"(s{i}_{j} - s{i} * s{j}) * {consistency_factor}D AS c{i}_{j}"
        for i, j in index_pairs
    ]
    location = [f"s{i} AS m{i}" for i in dimensions]
    return _cholesky_factorize(
        means.selectExpr("cohort", "start", "previous", *location, *covariances), ridge
    )


def _cholesky_factorize(estimates: DataFrame, ridge: Sequence[float]) -> DataFrame:
    """Replace covariances ``c<i>_<j>`` with the ridge-regularized Cholesky factor ``l<i>_<j>``, and add ``log_det``."""
    for i, min_std in enumerate(ridge):
        residuals = {
            j: f"c{i}_{j}" + "".join(f" - l{k}_{i} * l{k}_{j}" for k in range(i))
            for j in range(i, len(ridge))
        }
        estimates = estimates.withColumn(
            f"l{i}_{i}", expr(f"sqrt({residuals.pop(i)} + {min_std * min_std}D)")
        )
        estimates = estimates.withColumns(
            {
                f"l{i}_{j}": expr(f"({value}) / l{i}_{i}")
                for j, value in residuals.items()
            }
        )
    log_det = expr(" + ".join(f"2 * ln(l{i}_{i})" for i in range(len(ridge))))
    covariances = [
        f"c{i}_{j}" for i, j in combinations_with_replacement(range(len(ridge)), 2)
    ]
    return estimates.withColumn("log_det", log_det).drop(*covariances)
