"""Ranking within groups, without sorting a whole group in one task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    get,
    lit,
    monotonically_increasing_id,
    shiftright,
    substring,
)

from plantilla.functions import ColumnOrName
from plantilla.operators.histograms import histogram
from plantilla.operators.joins import join_null_safe
from plantilla.operators.skew import lookup_join
from plantilla.workspace import Scratch, materialize

_DIGEST_PREFIX = 4
_ROW_BITS = 33


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    n: int,
    output_col: str,
) -> DataFrame:
    """Return each group's top ``n`` rows, numbered from 1. For ``n`` below 1000, tasks limit before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(output_col, row_number).where(col(output_col) <= n)


def rank_descending(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    output_col: str,
    spread_by: Sequence[str],
) -> DataFrame:
    """Add a rank: 1 plus the number of rows in the group with a higher ``value_col``. ``df`` is read more than once."""
    rank = col("total") - col("below") - col("n") + 1
    ranks = histogram(df, keys, value_col).select(
        *keys, value_col, rank.alias(output_col)
    )
    return lookup_join(
        df, ranks, [*keys, value_col], spread_by, "left", nulls_match=True
    )


def sample_by_lowest_digest(
    df: DataFrame,
    keys: Sequence[str],
    digest: Column,
    sample_divisor: int,
    size_col: str,
) -> DataFrame:
    """Sample exactly ``ceil(size / sample_divisor)`` rows from each group, taking those with the lowest hex ``digest``.

    A histogram of digest prefixes determines which prefix buckets are sampled and how many rows come from the
    last one, so only those buckets are sorted, each independently. ``df`` is read twice.
    """
    bucketed = df.withColumn("_digest", digest).withColumn(
        "_slice", substring("_digest", 1, _DIGEST_PREFIX)
    )
    remaining_quota = expr(
        f"(total + {sample_divisor - 1}) div {sample_divisor} - below"
    )
    buckets = histogram(bucketed, keys, "_slice").select(
        *keys, "_slice", remaining_quota.alias("_wanted"), col("total").alias(size_col)
    )
    candidates = join_null_safe(
        bucketed, buckets.where(col("_wanted") > 0), [*keys, "_slice"]
    )
    row_number = F.row_number().over(
        Window.partitionBy(*keys, "_slice").orderBy("_digest")
    )
    return (
        candidates.withColumn("_place", row_number)
        .where("_place <= _wanted")
        .select(*df.columns, size_col)
    )


def add_global_row_number(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    output_col: str,
    scratch: Scratch | None = None,
) -> DataFrame:
    """Number all rows from 1 in the given order, using a range-partitioned sort and per-partition offsets.

    The sorted rows are materialized. Pass ``scratch`` to store them there if the result need not outlive it.
    """
    sorted_df = df.orderBy(*order_by).withColumn("_id", monotonically_increasing_id())
    materialized = (
        scratch.keep(sorted_df) if scratch else materialize(sorted_df, "numbered")
    )
    partition_id = shiftright("_id", _ROW_BITS).cast("int")
    sizes = dict(materialized.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=0
    )
    local_index = col("_id").bitwiseAND((1 << _ROW_BITS) - 1)
    return materialized.withColumn(
        output_col, get(lit(list(offsets)), partition_id) + local_index + 1
    ).drop("_id")


def add_group_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    output_col: str,
    scratch: Scratch,
) -> DataFrame:
    """Number the rows of each group from 1, like ``row_number``, but distribute large groups across tasks."""
    numbered = add_global_row_number(df, [*keys, *order_by], output_col, scratch)
    group_starts = numbered.groupBy(*keys).agg(F.min(output_col).alias("_first"))
    joined = lookup_join(numbered, group_starts, keys, [output_col], nulls_match=True)
    return joined.withColumn(output_col, col(output_col) - col("_first") + 1).drop(
        "_first"
    )
