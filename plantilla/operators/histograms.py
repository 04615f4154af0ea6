"""Exact order statistics by group, computed from value counts.

Rows are counted by group and value before sorting. For values from a bounded range, such as integer salaries,
this keeps each window partition small even when one group holds most of the table.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, when


def histogram(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Count rows per group and non-null value: ``n`` with that value, ``below`` it, and ``total`` in the group."""
    counts = (
        df.where(col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(count("*").alias("n"))
    )
    window = Window.partitionBy(*keys).orderBy(value_col)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return counts.withColumns(
        {
            "below": F.sum("n").over(running_window) - col("n"),
            "total": F.sum("n").over(full_window),
        }
    )


def quantile(value_col: str, fraction: float) -> Column:
    """Aggregate a :func:`histogram` to the quantile interpolated at zero-based position ``fraction * (total - 1)``."""
    position = (col("total") - 1) * fraction
    lower = F.max(when(col("below") <= floor(position), col(value_col)))
    upper = F.max(when(col("below") <= ceil(position), col(value_col)))
    return lower + (upper - lower) * F.max(position - floor(position))


def gini(value_col: str) -> Column:
    """Aggregate a :func:`histogram` of positive values to their Gini coefficient.

    To sum the pairwise differences, a value is added once for each smaller one and subtracted once for each larger one.
    """
    amount = col("n").cast("double") * col(value_col)
    rank_weight = 2 * col("below") + col("n") - col("total")
    return F.sum(amount * rank_weight) / (F.sum(amount) * F.max("total"))
