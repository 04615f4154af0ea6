"""Deduplication, type casting and validation."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, lit
from pyspark.sql.types import StringType

from plantilla.functions import ColumnOrName
from plantilla.functions.parsing import parse_int
from plantilla.functions.text import is_not_blank

Ranges = Mapping[str, tuple[int, int]]


def dedup_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName] = ()
) -> DataFrame:
    """Deduplicate by keeping the first row per key. Null is treated as a regular key value.

    Column names in ``order_by`` sort ascending with nulls last. It defaults to the non-key columns, so the result
    does not depend on partitioning. Spark keeps one row per key in each task before the shuffle, so hot keys
    do not cause skew.
    """
    order_by = order_by or [name for name in df.columns if name not in keys] or keys
    sort_cols = [
        asc_nulls_last(column) if isinstance(column, str) else column
        for column in order_by
    ]
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*sort_cols))
    return df.withColumn("_place", row_number).where(col("_place") == 1).drop("_place")


def distinct_rows(df: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """Return distinct combinations of ``columns`` (default: all). Nulls compare equal and differ from empty values."""
    return df.select(*(columns or df.columns)).distinct()


def drop_blank_keys(df: DataFrame, key: str) -> DataFrame:
    """Drop rows whose key is null, empty or only spaces. Remaining keys are not trimmed."""
    return df.where(is_not_blank(key))


def cast_int_if_present(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Cast ``columns`` to integers, skipping missing columns. Unparseable or overflowing values become null."""
    target_cols = set(columns)
    return df.withColumns(
        {
            field.name: (
                parse_int(field.name)
                if field.dataType == StringType()
                else col(field.name).try_cast("int")
            )
            for field in df.schema
            if field.name in target_cols
        }
    )


def within_ranges(ranges: Ranges) -> Column:
    """Check that every named column is within its inclusive range. Null values fail; the result is never null."""
    checks = [
        col(name).isNotNull() & col(name).between(low, high)
        for name, (low, high) in ranges.items()
    ]
    return reduce(and_, checks, lit(True))


def filter_ranges(df: DataFrame, ranges: Ranges) -> DataFrame:
    return df.where(within_ranges(ranges))


def filter_range_if_present(
    df: DataFrame, column: str, low: int, high: int
) -> DataFrame:
    """Apply :func:`filter_ranges` to one column, or return ``df`` unchanged if the column is missing."""
    return filter_ranges(df, {column: (low, high)}) if column in df.columns else df


def filter_positive(df: DataFrame, column: str) -> DataFrame:
    return df.where(col(column) > 0)
