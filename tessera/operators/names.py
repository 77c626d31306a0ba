"""Operators over an ordered list of names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.ordering import number_rows


def non_empty(df: DataFrame, col: str = "value") -> DataFrame:
    """Keep non-null values with at least one character (' ' is kept)."""
    return df.where(F.length(col) > 0)


def names_in_order(names: DataFrame) -> DataFrame:
    return number_rows(names, [F.col("pos")], "rank").select("rank", "pos", "value")


def uppercase_names(names: DataFrame) -> DataFrame:
    """Full, locale-independent upper-casing ('ß' becomes 'SS')."""
    return names.select("pos", F.upper("value").alias("value"))


def nth_item(df: DataFrame, order_col: str, n: int) -> DataFrame:
    """The n-th row in ``order_col`` order; a top-n per task, then one merge."""
    if n < 1:
        raise ValueError("n must be positive")
    return df.orderBy(F.col(order_col).asc()).offset(n - 1).limit(1)


def group_by_initial(names: DataFrame) -> DataFrame:
    """Upper-cased non-empty names grouped by first code point, members sorted, repeats kept.

    Repeated names are counted before the lists are built, so each group collects one
    entry per distinct member and expands the repeats afterwards.
    """
    upper = non_empty(names).select(F.upper("value").alias("v"))
    members = (upper.groupBy("v").agg(F.count(F.lit(1)).alias("k"))
               .withColumn("initial", F.substring("v", 1, 1)))
    grouped = members.groupBy("initial").agg(
        F.sort_array(F.collect_list(F.struct("v", "k"))).alias("m"))
    return grouped.select(
        "initial",
        F.flatten(F.transform("m", lambda e: F.array_repeat(e["v"], e["k"].cast("int"))))
        .alias("values"))
