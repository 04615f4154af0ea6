"""Salted joins for skewed keys.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle. Here the lookup side
has usually just been grouped by the join key, which rules that out, so hot keys are detected and salted explicitly.
"""

import json
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    from_json,
    inline,
    lit,
    map_from_entries,
    pmod,
    sequence,
    try_element_at,
    xxhash64,
)

from plantilla.operators.joins import join_null_safe

SALT = "_salt"
ROWS_PER_SPLIT_SETTING = "spark.plantilla.skew.rowsPerSplit"

# The most frequent keys are broadcast as hashes. Any key beyond this limit holds under 1/250,000 of the rows.
_MAX_HOT_KEYS = 250_000
_MAX_LITERAL_KEYS = 32
_HASH = "_key_hash"


def rows_per_split(spark: SparkSession) -> int:
    """Return the number of rows of one key that a single task may process before the key is salted."""
    return int(spark.conf.get(ROWS_PER_SPLIT_SETTING, "20000"))


@dataclass(frozen=True)
class HotKeys:
    """The number of splits for each hot key, by key hash. Affects only the query plan, never the result."""

    splits: Mapping[int, int] = field(default_factory=dict)

    @classmethod
    def measure(cls, df: DataFrame, keys: Sequence[str]) -> "HotKeys":
        """Detect hot keys by row count. Triggers a job that reads only the keys and shuffles only their hashes."""
        split_size = rows_per_split(df.sparkSession)
        key_counts = (
            df.groupBy(xxhash64(*keys)).count().where(col("count") > split_size)
        )
        return cls(
            {
                key_hash: math.ceil(count / split_size)
                for key_hash, count in key_counts.orderBy(desc("count")).take(
                    _MAX_HOT_KEYS
                )
            }
        )

    def __bool__(self) -> bool:
        return bool(self.splits)

    def scatter(
        self, df: DataFrame, keys: Sequence[str], spread_by: Sequence[str]
    ) -> DataFrame:
        """Assign each row a salt by hashing ``spread_by``, which keeps it deterministic across task retries."""
        if not self:
            return df.withColumn(SALT, lit(0))
        return self._with_ways(df, keys).withColumn(
            SALT, pmod(F.hash(*spread_by), SALT)
        )

    def replicate(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Replicate each row once per salt value of its key."""
        if not self:
            return df.withColumn(SALT, lit(0))
        return self._with_ways(df, keys).withColumn(
            SALT, explode(sequence(lit(0), col(SALT) - 1))
        )

    def _with_ways(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Set the salt column to the number of splits for each row's key, or 1 if the key is not hot."""
        splits_json = json.dumps(
            [
                {_HASH: key_hash, SALT: n_splits}
                for key_hash, n_splits in sorted(self.splits.items())
            ]
        )
        entries = from_json(
            lit(splits_json), f"array<struct<{_HASH}: long, {SALT}: int>>"
        )
        if len(self.splits) <= _MAX_LITERAL_KEYS:
            df = df.withColumn(
                SALT, try_element_at(map_from_entries(entries), xxhash64(*keys))
            )
        else:
            splits_df = df.sparkSession.range(1, numPartitions=1).select(
                inline(entries)
            )
            df = (
                df.drop(SALT)
                .join(broadcast(splits_df), xxhash64(*keys) == col(_HASH), "left")
                .drop(_HASH)
            )
        return df.withColumn(SALT, coalesce(SALT, lit(1)))


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    nulls_match: bool = False,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join a possibly skewed ``df`` to ``lookup_df``, which has one or a few rows per key, salting any hot keys.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. ``spread_by`` names columns of ``df`` that vary
    within a key and are hashed into the salt. Pass ``hot`` to reuse hot keys already detected in ``df``.
    """
    hot = HotKeys.measure(df, keys) if hot is None else hot
    if hot:
        # Equal values of different types hash differently, and both sides must agree on a key's hash.
        lookup_df = lookup_df.withColumns(
            {key: col(key).cast(df.schema[key].dataType) for key in keys}
        )
        df, lookup_df, keys = (
            hot.scatter(df, keys, spread_by),
            hot.replicate(lookup_df, keys),
            [*keys, SALT],
        )
    joined = (
        join_null_safe(df, lookup_df, keys, how)
        if nulls_match
        else df.join(lookup_df, list(keys), how)
    )
    return joined.drop(SALT)
