"""Data profiling: missing cells, domains, label crosstabs, histograms, kernel densities
and Pearson correlations.

Each statistic is computed for all columns in one pass: the columns are either
aggregated side by side in a single ``agg`` or unpivoted into (column, value) rows and
grouped once, so the number of scans does not grow with the number of columns.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.parsing import is_missing

_FLOATING = (T.DoubleType, T.FloatType)


def _is_floating(df: DataFrame, col: str) -> bool:
    return isinstance(df.schema[col].dataType, _FLOATING)


def missing_counts(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """(column, n_missing): nulls, plus NaN in floating-point columns."""
    cols = cols or df.columns
    wide = df.agg(*[F.count_if(is_missing(c, _is_floating(df, c))).alias(c) for c in cols])
    return wide.unpivot([], cols, "column", "n_missing")


def melt(df: DataFrame, cols: list[str], ids: list[str] | None = None,
         value_type: str = "string") -> DataFrame:
    """Unpivot ``cols`` into (ids..., column, value) rows, values cast to one type."""
    cast = df.select(*(ids or []), *[F.col(c).cast(value_type).alias(c) for c in cols])
    return cast.unpivot(ids or [], cols, "column", "value")


def distinct_values(df: DataFrame, cols: list[str]) -> DataFrame:
    """(column, value) for every distinct value of each column, null included."""
    return melt(df, cols).distinct()


def label_crosstab(df: DataFrame, cols: list[str], label: str) -> DataFrame:
    """(column, value, label, n, pct): label shares within each category value.

    Each value gets a row for every label of the table, with 0 where they never meet.
    """
    labelled = df.where(F.col(label).isNotNull())
    long = melt(labelled, cols, [label]).where(F.col("value").isNotNull())
    counts = long.groupBy("column", "value", F.col(label).alias("label")).agg(F.count(F.lit(1)).alias("n"))
    per_value = counts.groupBy("column", "value").agg(
        F.map_from_entries(F.collect_list(F.struct("label", "n"))).alias("found"), F.sum("n").alias("total"))
    labels = labelled.select(F.array_sort(F.collect_set(label))).scalar()
    cells = per_value.select("column", "value", "found", "total", F.explode(labels).alias("label"))
    n = F.coalesce(F.try_element_at("found", F.col("label")), F.lit(0)).cast("bigint")
    return cells.select("column", "value", "label", n.alias("n"), (n * 100.0 / F.col("total")).alias("pct"))


def _usable_values(df: DataFrame, cols: list[str], label: str) -> DataFrame:
    """(column, label, x) for non-null, non-NaN values of rows with a label."""
    long = melt(df.where(F.col(label).isNotNull()), cols, [label], "double")
    return (long.where(F.col("value").isNotNull() & ~F.isnan("value"))
            .select("column", F.col(label).alias("label"), F.col("value").alias("x")))


def label_histogram(df: DataFrame, cols: list[str], label: str, bins: int = 10) -> DataFrame:
    """Density histograms per (column, label) over that pair's own range.

    Bin b covers [lo + (b-1)w, lo + bw), the last bin closed at the maximum; a constant
    pair uses [min - 0.5, min + 0.5]. The per-pair range table is tiny and broadcast.
    """
    values = _usable_values(df, cols, label)
    stats = (values.groupBy("column", "label")
             .agg(F.min("x").alias("mn"), F.max("x").alias("mx"), F.count(F.lit(1)).alias("m"))
             .select("column", "label", "m",
                     F.when(F.col("mx") > F.col("mn"), F.col("mn"))
                     .otherwise(F.col("mn") - 0.5).alias("lo0"),
                     F.when(F.col("mx") > F.col("mn"), (F.col("mx") - F.col("mn")) / bins)
                     .otherwise(F.lit(1.0) / bins).alias("w")))
    placed = values.join(F.broadcast(stats), ["column", "label"])
    raw = F.floor((F.col("x") - F.col("lo0")) / F.col("w")).cast("int")
    idx = F.least(F.greatest(raw, F.lit(0)), F.lit(bins - 1))
    # Move values that rounding put on the wrong side of an edge.
    idx = (F.when(F.col("x") < F.col("lo0") + idx * F.col("w"), idx - 1)
           .when((idx < bins - 1) & (F.col("x") >= F.col("lo0") + (idx + 1) * F.col("w")), idx + 1)
           .otherwise(idx))
    counts = (placed.select("column", "label", (F.greatest(idx, F.lit(0)) + 1).alias("bin"))
              .groupBy("column", "label", "bin").agg(F.count(F.lit(1)).alias("n")))
    grid = stats.select("column", "label", "m", "lo0", "w",
                        F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return (grid.join(counts, ["column", "label", "bin"], "left")
            .select("column", "label", F.col("bin").cast("int"),
                    (F.col("lo0") + (F.col("bin") - 1) * F.col("w")).alias("lo"),
                    (F.col("lo0") + F.col("bin") * F.col("w")).alias("hi"),
                    F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
                    (F.coalesce("n", F.lit(0)) / (F.col("m") * F.col("w"))).alias("density")))


def label_density(df: DataFrame, cols: list[str], label: str, points: int = 1000) -> DataFrame:
    """Gaussian kernel density per (column, label) on an evenly spaced grid.

    Bandwidth h = sample stddev x m^(-1/5); the grid spans min - R/2 .. max + R/2.
    Repeated values are weighted once. Every task adds the kernels of its values to one grid per
    column and label, and only these grids are shuffled and added up.
    """
    values = _usable_values(df, cols, label)
    weighted = values.groupBy("column", "label", "x").agg(F.count(F.lit(1)).alias("k"))
    stats = (values.groupBy("column", "label")
             .agg(F.count(F.lit(1)).alias("m"), F.stddev_samp("x").alias("sd"),
                  F.min("x").alias("mn"), F.max("x").alias("mx"))
             .where((F.col("m") >= 2) & (F.col("sd") > 0))
             .select("column", "label", "m",
                     (F.col("sd") * F.pow(F.col("m").cast("double"), -0.2)).alias("h"),
                     (F.col("mn") - (F.col("mx") - F.col("mn")) / 2).alias("g0"),
                     ((F.col("mx") - F.col("mn")) * 2 / (points - 1)).alias("step")))
    place = np.arange(points)

    def add_kernels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grids: dict[tuple, np.ndarray] = {}
        for batch in batches:
            rows = batch.to_pandas()
            for key, part in rows.groupby(["column", "label", "m", "h", "g0", "step"], dropna=False):
                h, g0, step = key[3:]
                grid = grids.setdefault(key, np.zeros(points))
                for i in range(0, len(part), 1024):
                    x, k = (part[c].to_numpy(float)[i:i + 1024] for c in ("x", "k"))
                    grid += k @ np.exp(-((g0 + place * step - x[:, None]) ** 2) / (2 * h * h))
        if grids:
            yield pa.record_batch([*map(pa.array, zip(*grids)), pa.array(list(grids.values()), pa.list_(pa.float64()))],
                                  ["column", "label", "m", "h", "g0", "step", "grid"])

    grids = weighted.join(F.broadcast(stats), ["column", "label"]).select(
        "column", "label", "m", "h", "g0", "step", "x", "k").mapInArrow(
        add_kernels, "column string, label string, m bigint, h double, g0 double, step double, grid array<double>")
    spread = grids.select("column", "label", "m", "h", "g0", "step", F.posexplode("grid").alias("i", "s"))
    grid_x = F.col("g0") + F.col("i") * F.col("step")
    sums = spread.groupBy("column", "label", "i", "m", "h", "g0", "step").agg(
        F.sum("s").alias("s"))
    return sums.select("column", "label", F.col("i").cast("int"), grid_x.alias("x"),
                       (F.col("s") / (F.col("m") * F.col("h") * math.sqrt(2 * math.pi)))
                       .alias("density"))


def _pair_correlations(df: DataFrame, pairs: list[tuple[str, str]]) -> DataFrame:
    """(a, b, r) for the given column pairs.

    One pass finds each column's mean. In the next, every task adds up squares and products of the
    distances from these means, for all pairs at once and over rows where both values are present and
    not NaN, and hands on one row for each pair. r is null for a constant side or fewer than two rows,
    and exactly 1 on the diagonal of a varying column.
    """
    cols = sorted({c for p in pairs for c in p})
    typed = df.select(*[F.nanvl(F.col(c).cast("double"), F.lit(None)).alias(f"c{i}") for i, c in enumerate(cols)])
    means = np.array([m or 0.0 for m in typed.agg(*[F.avg(c) for c in typed.columns]).first()])
    at = np.array([(cols.index(a), cols.index(b)) for a, b in pairs]).T

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shape = len(cols), len(cols)
        n, total, squares, products = (np.zeros(shape) for _ in range(4))
        low, high = np.full(shape, np.inf), np.full(shape, -np.inf)
        for batch in batches:
            x = np.column_stack([c.to_numpy(zero_copy_only=False).astype(float) for c in batch.columns]) - means
            there = ~np.isnan(x)
            x[~there] = 0
            held = there.astype(float)
            n += held.T @ held
            total += x.T @ held
            squares += (x * x).T @ held
            products += x.T @ x
            for j in range(len(cols)):
                both = there & there[:, [j]]
                low[:, j] = np.minimum(low[:, j], np.where(both, x, np.inf).min(axis=0, initial=np.inf))
                high[:, j] = np.maximum(high[:, j], np.where(both, x, -np.inf).max(axis=0, initial=-np.inf))
        a, b = at
        yield pa.record_batch({"pair": np.arange(len(a)), "n": n[a, b], "p": products[a, b]} | {
            f"{name}{side}": values[i, j] for name, values in (("s", total), ("q", squares), ("low", low), ("high", high))
            for side, i, j in (("a", a, b), ("b", b, a))})

    sums = ["n", "p", "sa", "sb", "qa", "qb"]
    ends = {"lowa": F.min, "lowb": F.min, "higha": F.max, "highb": F.max}
    names = ["n", "p", "sa", "sb", "qa", "qb", "lowa", "lowb", "higha", "highb"]
    parts = typed.mapInArrow(add_up, "pair bigint, " + ", ".join(f"{c} double" for c in names))
    stats = parts.groupBy("pair").agg(*[F.sum(c).alias(c) for c in sums], *[f(c).alias(c) for c, f in ends.items()])
    r = F.expr("(p - sa * sb / n) / sqrt((qa - sa * sa / n) * (qb - sb * sb / n))")
    varies = F.expr("n >= 2 and lowa < higha and lowb < highb")
    every = df.sparkSession.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pairs)], "pair bigint, a string, b string")
    return every.join(stats, "pair", "left").select("a", "b", F.when(varies, F.when(F.col("a") == F.col("b"), 1.0).otherwise(r)).alias("r"))


def correlations_with(df: DataFrame, cols: list[str], target: str) -> DataFrame:
    """(column, r): Pearson r of each column with ``target`` over rows where both are
    present and not NaN; null for a constant side or fewer than two rows. One pass."""
    pairs = [(c, target) for c in cols]
    return _pair_correlations(df, pairs).select(F.col("a").alias("column"), "r")


def correlation_matrix(df: DataFrame, cols: list[str]) -> DataFrame:
    """(a, b, r) for every ordered pair; one triangle is aggregated and mirrored."""
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i:]]
    tri = _pair_correlations(df, pairs)
    both = F.when(F.col("a") == F.col("b"), F.array(F.struct("a", "b", "r"))).otherwise(
        F.array(F.struct("a", "b", "r"),
                F.struct(F.col("b").alias("a"), F.col("a").alias("b"), "r")))
    return tri.select(F.explode(both).alias("c")).select("c.*")


def survival_curve(rows: DataFrame, group: str, time: str, left: str) -> DataFrame:
    """Product-limit estimate of the share that is still there after each ``time``, per ``group``.

    ``left`` tells whether a row's subject left at its time or was still there. Rows are counted per time
    first, so only different times are put in order.
    """
    times = rows.groupBy(group, time).agg(F.count(F.lit(1)).alias("n"), F.count_if(left).alias("churned"))
    later = Window.partitionBy(group).orderBy(F.desc(time))
    times = times.withColumn("at_risk", F.sum("n").over(later))
    earlier = Window.partitionBy(group).orderBy(time).rowsBetween(Window.unboundedPreceding, 0)
    return times.select(group, time, "at_risk", "churned", F.product(1 - F.col("churned") / F.col("at_risk")).over(earlier).alias("survival"))
