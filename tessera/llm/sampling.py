"""Samples of bounded size for fitting models, and folds held out from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(key: Column, folds: int) -> Column:
    """Fold of a row: the CRC-32 of its key as text, modulo ``folds``; null keys have fold -1."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % folds, F.lit(-1))


def bounded_sample(rows: DataFrame, key: str, size: int, by: str | None = None) -> DataFrame:
    """About ``size`` rows at most, or so many of each value of ``by``, drawn by a hash of ``key``.

    Counting reads only ``key`` and ``by``. Tables that are smaller come whole.
    """
    group = F.col(by) if by else F.lit(0)
    counts = {r[0]: r[1] for r in rows.groupBy(group.alias("g")).count().collect()}
    draw = F.xxhash64(F.col(key), F.lit("sample"))
    keep = F.lit(False)
    for value, n in counts.items():
        drawn = F.lit(True) if n <= size else draw < F.lit((size << 64) // n - (1 << 63))
        keep = keep | (group.eqNullSafe(F.lit(value)) & drawn)
    return rows.where(keep)
