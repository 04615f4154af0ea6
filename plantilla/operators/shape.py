"""Projections and derived columns. An unknown column raises an error, where Spark would often ignore it."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from plantilla.operators.columns import require_columns


class Band(NamedTuple):
    """A bin that assigns ``label`` to values below ``upper``, or up to and including it if ``inclusive``."""

    upper: int
    inclusive: bool
    label: str


def project_columns(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    return require_columns(rows, columns).select(*columns)


def rename_columns(rows: DataFrame, names: Mapping[str, str]) -> DataFrame:
    return require_columns(rows, names).withColumnsRenamed(dict(names))


def drop_columns(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    return require_columns(rows, columns).drop(*columns)


def copy_column(rows: DataFrame, source: str, target: str) -> DataFrame:
    return require_columns(rows, [source]).withColumn(target, col(source))


def band_column(
    rows: DataFrame, column: str, target: str, bands: Sequence[Band], default: str
) -> DataFrame:
    """Label each value with the first matching band. Nulls and values above all bands get ``default``."""
    value = col(column)
    label = lit(default)
    for band in reversed(bands):
        label = when(
            value <= band.upper if band.inclusive else value < band.upper, band.label
        ).otherwise(label)
    return require_columns(rows, [column]).withColumn(target, label)
