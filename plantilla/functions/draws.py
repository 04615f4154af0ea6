"""Deterministic random values. Each depends only on a seed, a field name and a row number, not on partitioning."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import get, lit, pmod, size, xxhash64


@dataclass(frozen=True)
class UniformSampler:
    """Draw independent uniform samples per row. The same ``field`` and row always produce the same value."""

    seed: int
    row: Column

    def integer(self, field: str, low: int, high: int) -> Column:
        """Sample an integer between ``low`` and ``high``, inclusive."""
        return self._below(field, lit(high - low + 1)) + low

    def choice(self, field: str, options: Sequence[str] | Column) -> Column:
        """Sample one element from ``options``, a list or an array column."""
        options = options if isinstance(options, Column) else lit(list(options))
        return get(options, self._below(field, size(options)))

    def _below(self, field: str, upper_bound: Column) -> Column:
        return pmod(xxhash64(lit(self.seed), lit(field), self.row), upper_bound).cast(
            "int"
        )
