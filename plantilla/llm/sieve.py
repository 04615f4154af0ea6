"""A size-bounded Bloom filter over 64-bit hashes, built with Spark and probed with NumPy."""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, expr, shiftrightunsigned

_MAX_CELLS = 1 << 22


class Sieve(NamedTuple):
    """A blocked Bloom filter in which each hash sets three bits of one 64-bit block.

    There are no false negatives, and the false positive rate grows as the filter fills.
    """

    bits: np.ndarray

    @classmethod
    def of(cls, hashes_df: DataFrame, n_hashes: int) -> "Sieve":
        """Build a filter from the ``hash`` column, with about one block per hash, capped at 32 MiB.

        Only the aggregated blocks are collected to the driver.
        """
        bits = np.zeros(min(1 << n_hashes.bit_length(), _MAX_CELLS), np.int64)
        block_index = (
            shiftrightunsigned("hash", 18).bitwiseAND(len(bits) - 1).alias("cell")
        )
        mask = expr(
            " | ".join(
                f"shiftleft(1L, int(shiftright(hash, {shift}) & 63))"
                for shift in (0, 6, 12)
            )
        )
        blocks = (
            hashes_df.groupBy(block_index).agg(bit_or(mask).alias("bits")).toArrow()
        )
        bits[blocks["cell"].to_numpy()] = blocks["bits"].to_numpy()
        return cls(bits.view(np.uint64))

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        blocks = self.bits[(hashes >> 18).view(np.int64) & len(self.bits) - 1]
        return (
            blocks >> (hashes & 63)
            & blocks >> (hashes >> 6 & 63)
            & blocks >> (hashes >> 12 & 63)
            & 1
        ).astype(bool)
