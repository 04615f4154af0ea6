"""Common DataFrame queries: filter, count and preview."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from plantilla.functions import ColumnOrName


def filter_equals(df: DataFrame, column: str, value: str | int) -> DataFrame:
    """Return the rows where ``column`` equals ``value``. Partition pruning applies if it is a partition column."""
    return df.where(col(column) == value)


def count_by(df: DataFrame, keys: Sequence[str], output_col: str = "n") -> DataFrame:
    return df.groupBy(*keys).agg(count("*").alias(output_col))


def preview(
    df: DataFrame, n: int = 10, order_by: Sequence[ColumnOrName] = ()
) -> DataFrame:
    """Return ``n`` arbitrary rows, or the top ``n`` by ``order_by``, for which each task keeps only its local top ``n``."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def preview_matching(
    df: DataFrame,
    column: str,
    value: str | int,
    n: int = 10,
    order_by: Sequence[ColumnOrName] = (),
) -> DataFrame:
    return preview(filter_equals(df, column, value), n, order_by)
