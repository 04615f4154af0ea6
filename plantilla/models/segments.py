"""Workforce segmentation with deterministic k-means.

MLlib's k-means samples initial centroids from each partition, so its results depend on partitioning. This
implementation uses deterministic initialization and integer sums to produce the same segments on any Spark cluster.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    count,
    count_if,
    lit,
    percentile,
    struct,
    width_bucket,
)

from plantilla.models import NotConvergedError
from plantilla.plans.mart import employee_mart
from plantilla.schemas import INTEGER_COLUMNS, KEY
from plantilla.workspace import materialize

Point = tuple[float, ...]

_GRID_CELLS = 10_000
_MAX_ITERATIONS = 100
_CONVERGENCE_TOLERANCE = 0.01


@dataclass(frozen=True)
class SegmentModel:
    """K-means centroids in the original units of ``columns``. Distances use inverse-variance column weights."""

    columns: Sequence[str]
    weights: Sequence[float]
    centres: Sequence[Point] = ()

    def nearest(self) -> Column:
        """Return a struct of each row's squared ``distance`` to the nearest centroid and its ``segment`` ID."""
        candidates = [
            struct(
                self._distance(centroid).alias("distance"),
                lit(segment_id).alias("segment"),
            )
            for segment_id, centroid in enumerate(self.centres)
        ]
        return array_min(array(*candidates))

    def _distance(self, centroid: Point) -> Column:
        diffs = [col(name) - value for name, value in zip(self.columns, centroid)]
        return sum(diff * diff * weight for diff, weight in zip(diffs, self.weights))


def fit_segments(df: DataFrame, columns: Sequence[str], k: int) -> SegmentModel:
    """Run Lloyd's algorithm on standardized integer ``columns``, with one aggregation of ``df`` per iteration.

    Centroids are initialized from a coarse grid summary, so convergence usually takes two iterations.
    All ``k`` segments are non-empty if there are at least ``k`` distinct points.
    """
    decimal_cols = [col(name).cast("decimal(19,0)") for name in columns]
    n, sums, sums_of_squares, ranges = df.agg(
        count("*"),
        array(*map(F.sum, decimal_cols)),
        array(*[F.sum(value * value) for value in decimal_cols]),
        array(*[array(F.min(name), F.max(name)) for name in columns]),
    ).first()
    if not n:
        return SegmentModel(columns, [0.0] * len(columns), [(0.0,) * len(columns)])
    scaled_variances = [
        n * int(sum_sq) - int(total) ** 2
        for total, sum_sq in zip(sums, sums_of_squares)
    ]
    weights = [
        n * n / scaled_variance if scaled_variance else 0.0
        for scaled_variance in scaled_variances
    ]
    centroids = _initial_centroids(
        _aggregate_grid_cells(df, columns, ranges, k), weights
    )

    prev_model = None
    model = _reseed_empty_clusters(df, SegmentModel(columns, weights, centroids), k)
    for _ in range(_MAX_ITERATIONS):
        segment = model.nearest()["segment"]
        is_reassigned = (
            segment != prev_model.nearest()["segment"] if prev_model else lit(True)
        )
        clusters = df.groupBy(segment.alias("segment")).agg(
            *_count_and_sum_exprs(columns), count_if(is_reassigned).alias("moved")
        )
        clusters = sorted(clusters.collect())
        all_nonempty = len(clusters) == len(model.centres)
        if (
            all_nonempty
            and sum(cluster.moved for cluster in clusters) <= _CONVERGENCE_TOLERANCE * n
        ):
            return prev_model
        means = [
            tuple(total / cluster.n for total in cluster.sums) for cluster in clusters
        ]
        prev_model = model if all_nonempty else None
        model = _reseed_empty_clusters(df, replace(model, centres=means), k)
    raise NotConvergedError(
        f"The segments were still moving after {_MAX_ITERATIONS} iterations"
    )


def _count_and_sum_exprs(columns: Sequence[str]) -> list[Column]:
    return [count("*").alias("n"), array(*map(F.sum, columns)).alias("sums")]


def _aggregate_grid_cells(
    df: DataFrame, columns: Sequence[str], ranges: list[list[int]], k: int
) -> list[Row]:
    """Aggregate into about ``_GRID_CELLS`` cells, each within one of ``k`` quantile buckets of the first column."""
    quantiles = [i / k for i in range(1, k)]
    (splits,) = (
        df.groupBy(columns[0])
        .count()
        .agg(percentile(columns[0], quantiles, col("count")))
        .first()
    )
    n_bins = lit(int(_GRID_CELLS ** (1 / len(columns))))
    cell = [
        width_bucket(name, lit(low), lit(high + 1), n_bins)
        for name, (low, high) in zip(columns, ranges)
    ]
    quantile_bucket = sum(
        ((col(columns[0]) > split).cast("int") for split in splits or ()), lit(0)
    )
    return sorted(
        df.groupBy(quantile_bucket.alias("group"), *cell)
        .agg(*_count_and_sum_exprs(columns))
        .collect()
    )


def _initial_centroids(cells: list[Row], weights: Sequence[float]) -> list[Point]:
    """Run Lloyd's algorithm on grid cells, starting from their quantile buckets. The cost never increases."""
    labels, sizes, sums = (
        np.array([cell[name] for cell in cells]) for name in ("group", "n", "sums")
    )
    points = sums / sizes[:, None]
    for _ in range(_MAX_ITERATIONS):
        centroids = np.array(
            [
                sums[labels == i].sum(axis=0) / sizes[labels == i].sum()
                for i in np.unique(labels)
            ]
        )
        prev_labels, labels = labels, (
            (points[:, None] - centroids) ** 2 * weights
        ).sum(axis=2).argmin(axis=1)
        if np.array_equal(prev_labels, labels):
            break
    return [tuple(centroid) for centroid in centroids.tolist()]


def _reseed_empty_clusters(df: DataFrame, model: SegmentModel, k: int) -> SegmentModel:
    """Reseed empty clusters with the points farthest from the remaining centroids."""
    while len(model.centres) < k:
        distance, *point = df.agg(
            F.max(struct(model.nearest()["distance"], *model.columns))
        ).first()[0]
        if distance == 0:
            break
        model = replace(model, centres=[*model.centres, tuple(point)])
    return model


def segment_people(mart: DataFrame, k: int = 5) -> DataFrame:
    """Assign each employee to one of ``k`` segments of similar salary, tenure and hours."""
    features = materialize(mart.select(KEY, *INTEGER_COLUMNS), "points")
    return features.withColumn(
        "segment", fit_segments(features, INTEGER_COLUMNS, k).nearest()["segment"]
    )


def workforce_segments(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Segment the mart into groups of similar salary, tenure and hours."""
    return segment_people(employee_mart(spark, data_dir), k)
