"""Seeded, partitioning-independent row hashes for sampling, shuffling and splitting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_UNIT = 1 << 53


def row_hash(seed: int, cols: list[str]) -> Column:
    """A 64-bit hash of the seed and the row's values: identical rows hash alike, and the
    value never depends on partitioning or input order."""
    return F.xxhash64(F.lit(int(seed)), *[F.col(c) for c in cols])


def unit_interval(h: Column) -> Column:
    """Map a 64-bit hash to a double uniform in [0, 1)."""
    return F.pmod(h, F.lit(_UNIT)).cast("double") / float(_UNIT)
