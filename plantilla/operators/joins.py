"""Equi-joins on shared column names. No broadcast hints are used: Spark chooses the strategy from size statistics."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col


def join_on_key(
    left: DataFrame, right: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Equi-join on ``key``. The result has a single key column and preserves the left side's column order."""
    joined = left.join(right, key, how)
    return joined.select(
        *left.columns, *[name for name in joined.columns if name not in left.columns]
    )


def join_sources(
    base: DataFrame, others: Iterable[DataFrame], key: str, how: str = "inner"
) -> DataFrame:
    """Join several DataFrames on one key. Inputs just deduplicated by that key are not shuffled again."""
    return reduce(lambda acc, df: join_on_key(acc, df, key, how), others, base)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left join in which null keys match each other, as they do in ``groupBy``."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
