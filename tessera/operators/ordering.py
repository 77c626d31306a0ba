"""Gapless numbering in a total order, without a single-partition window or a stored copy.

A global ``row_number()`` over an unpartitioned window moves every row into one task. Here equal
rows are counted first, and the counts cut into blocks, so a row that makes up a third of the table
is still spread. A weighted sample of the blocks divides the order into ranges of like size. Each
range is numbered on its own, starts behind the rows of the ranges before it, and gives back the
copies of each row. Every step depends on the values alone, so a task that runs again finds the
same ranges and the same numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.keys import row_hash, unit_interval

#: Copies of one row that stay together.
BLOCK = 1000
#: Ranges at most; their bounds are sent to every task. Beyond it, ranges grow and are sorted on disk.
MOST_RANGES = 16384
_SAMPLED_PER_RANGE = 8


def _in_ranges(df: DataFrame, order_by: list[Column], partitions: int) -> DataFrame:
    """Each different row as ``row``, in blocks of ``_n`` copies with their ``_place`` in the order and ``_range``."""
    keys = [part for c in order_by for part in (c.isNull(), c)]
    copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    blocks = copies.select("*", F.explode(F.sequence(F.lit(0), F.expr(f"(_copies - 1) div {BLOCK}"))).alias("_block"))
    placed = blocks.select(
        F.struct(*df.columns).alias("row"), F.least(F.lit(BLOCK), F.col("_copies") - F.col("_block") * BLOCK).alias("_n"),
        F.struct(*[k.alias(f"k{i}") for i, k in enumerate([*keys, F.xxhash64(*df.columns), F.col("_block")])]).alias("_place"))
    # The smallest of exponential draws with rate n are a sample weighted by n.
    draw = -F.log(unit_interval(F.xxhash64("_place")) + 1e-18) / F.col("_n")
    sample = placed.select("_place", draw.alias("draw")).orderBy("draw").limit(partitions * _SAMPLED_PER_RANGE)
    bounds = sample.agg(F.filter(F.sort_array(F.collect_list("_place")),
                                 lambda _, i: i % _SAMPLED_PER_RANGE == _SAMPLED_PER_RANGE - 1)).scalar()
    halves = F.array(*[F.lit(1 << i) for i in reversed(range(partitions.bit_length()))])
    return placed.withColumn("_bounds", bounds).withColumn("_range", F.aggregate(
        halves, F.lit(0), lambda low, step: F.when(
            F.get(F.col("_bounds"), low + step - 1) < F.col("_place"), low + step).otherwise(low))).drop("_bounds")


def number_rows(df: DataFrame, order_by: list[Column], name: str = "rank",
                partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1-based position of each row by ``order_by``, ascending with nulls last.

    Ties are ordered by a hash of the row. The output keeps every input row; -0.0 becomes 0.0. ``partitions`` sets the
    number of ranges; by default there are as many as the input has partitions, which grow with its
    size, and at least the session's shuffle partitions.
    """
    n_parts = partitions or max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), df.rdd.getNumPartitions())
    rows = _in_ranges(df, order_by, min(n_parts, MOST_RANGES))
    # One row per range: a bounded table, summed in order and broadcast back.
    sizes = rows.groupBy("_range").agg(F.sum("_n").alias("_size"))
    before = sizes.select("_range", (F.sum("_size").over(Window.orderBy("_range")) - F.col("_size")).alias("_before"))
    up_to = F.sum("_n").over(Window.partitionBy("_range").orderBy("_place").rowsBetween(Window.unboundedPreceding, 0))
    last = F.col("_before") + F.col("_up_to")
    numbered = rows.withColumn("_up_to", up_to).join(F.broadcast(before), "_range")
    return numbered.select(F.explode(F.sequence(last - F.col("_n") + 1, last)).alias(name), "row.*")


def seeded_permutation(df: DataFrame, seed: int, name: str = "rank") -> DataFrame:
    """Rank rows by a seeded hash of their values (then by the values themselves), so the
    permutation depends on the seed and the data only, never on partitioning."""
    cols = df.columns
    keyed = df.withColumn("_h", row_hash(seed, cols))
    ranked = number_rows(keyed, [F.col("_h"), *map(F.col, cols)], name)
    return ranked.drop("_h")


def exact_sample(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Exactly floor(fraction x n) rows: the first rows of the seeded hash order.

    The seeded hash maps rows uniformly onto [0, 1), so the cut lies near ``fraction``.
    One aggregate counts all rows and the rows below a ladder of bounds around it
    (fraction -/+ 1e-9 ... 0.5, and 0 and 1); every row below the tightest lower bound is
    kept, and only the band up to the tightest upper bound is ordered and numbered to
    take the rows still missing. The full table is never sorted.
    """
    cols = df.columns
    keyed = df.withColumn("_h", row_hash(seed, cols)).withColumn("_u", unit_interval(F.col("_h")))
    frac = float(fraction)
    steps = sorted({d * m for d in (1e-9, 1e-8, 1e-7, 1e-6, 1e-5, 1e-4, 1e-3, 1e-2, 1e-1)
                    for m in (1, 2, 5)} | {0.5})
    bounds = sorted({0.0, 1.0} | {min(max(frac + sgn * d, 0.0), 1.0) for d in steps
                                   for sgn in (-1, 1)})
    row = keyed.agg(F.count(F.lit(1)).alias("n"),
                    *[F.count_if(F.col("_u") < b).alias(f"b{i}") for i, b in enumerate(bounds)]).first()
    below = {b: row[f"b{i}"] for i, b in enumerate(bounds)}
    below[1.0] = row.n
    m = int(frac * row.n)
    lo = max(b for b in bounds if below[b] <= m)
    hi = min(b for b in bounds if below[b] >= m and b >= lo)
    need = m - below[lo]
    inside = keyed.where(F.col("_u") < lo).select(*cols)
    if need <= 0:
        return inside
    band = keyed.where((F.col("_u") >= lo) & (F.col("_u") < hi))
    if hi == 1.0:
        band = keyed.where(F.col("_u") >= lo)
    order = [F.col("_u"), F.col("_h"), *map(F.col, cols)]
    ranked = number_rows(band, order, "_rank")
    return inside.unionByName(ranked.where(F.col("_rank") <= need).select(*cols))


def bernoulli_sample(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Keep each row with probability ``fraction`` by a seeded hash of its values, so
    identical rows share their fate and the sample never depends on partitioning."""
    return df.where(unit_interval(row_hash(seed, df.columns)) < float(fraction))
