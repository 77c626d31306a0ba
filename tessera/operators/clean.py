"""Cleaning: mean and mode imputation, strict flags, constant fills and de-duplication.

Fitted values (means, modes) come from one aggregate each and are applied as literals,
the way Spark ML imputers apply their surrogates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.profile import melt


def column_means(df: DataFrame, cols: list[str]) -> dict[str, float | None]:
    """Mean of each column's non-null, non-NaN values (None when there are none)."""
    row = df.agg(*[F.avg(F.when(~F.isnan(c), F.col(c))).alias(c) for c in cols]).first()
    return {c: row[c] for c in cols}


def fill_missing(df: DataFrame, values: dict[str, object], nan_too: bool = False) -> DataFrame:
    """Replace nulls (and NaN when ``nan_too``) in each column by its given value, which may be null."""
    out = {}
    for c, v in values.items():
        missing = F.col(c).isNull() | F.isnan(c) if nan_too else F.col(c).isNull()
        out[c] = F.when(missing, F.lit(v)).otherwise(F.col(c))
    return df.withColumns(out) if out else df


def impute_mean(df: DataFrame, cols: list[str]) -> DataFrame:
    return fill_missing(df, column_means(df, cols), nan_too=True)


def positive_flag(c: str):
    """1 for a number greater than 0, else 0 (null, NaN, zero and negatives)."""
    return F.when(F.col(c).isNotNull() & ~F.isnan(c) & (F.col(c) > 0), 1).otherwise(0)


def column_modes(df: DataFrame, cols: list[str], cumulative: bool = False) -> DataFrame:
    """(column, mode, n): most frequent non-null value per column, ties to the smallest.

    Both forms make one pass: the columns are unpivoted into (column, value) entries and
    counted together. With ``cumulative``, each column only counts rows that are non-null
    in every earlier column; a flag carried with each entry selects those rows.
    """
    if cumulative:
        entries, prefix = [], F.lit(True)
        for c in cols:
            entries.append(F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value"),
                                    prefix.alias("ok")))
            prefix = prefix & F.col(c).isNotNull()
        counts = (df.select(F.explode(F.array(*entries)).alias("e")).select("e.*")
                  .where(F.col("ok") & F.col("value").isNotNull())
                  .groupBy("column", "value").agg(F.count(F.lit(1)).alias("n")))
    else:
        counts = (melt(df, cols).where(F.col("value").isNotNull())
                  .groupBy("column", "value").agg(F.count(F.lit(1)).alias("n")))
    best = F.row_number().over(Window.partitionBy("column")
                               .orderBy(F.col("n").desc(), F.col("value").asc()))
    order = {c: i for i, c in enumerate(cols)}
    position = F.create_map(*[x for c, i in order.items() for x in (F.lit(c), F.lit(i))])
    return (counts.withColumn("_best", best).where(F.col("_best") == 1)
            .select("column", F.col("value").alias("mode"), "n")
            .orderBy(position[F.col("column")]))


def fitted_modes(df: DataFrame, cols: list[str]) -> dict[str, str | None]:
    modes = {r["column"]: r["mode"] for r in column_modes(df, cols).collect()}
    return {c: modes.get(c) for c in cols}


def impute_mode(df: DataFrame, cols: list[str]) -> DataFrame:
    """Fill nulls with each column's mode; '' and ' ' are values and stay."""
    return fill_missing(df, fitted_modes(df, cols))


def fill_undefined(df: DataFrame, cols: list[str], value: str = "Not Defined") -> DataFrame:
    """Replace null and the empty string by a constant; ' ' is kept."""
    return df.withColumns({c: F.coalesce(F.nullif(F.col(c), F.lit("")), F.lit(value))
                           for c in cols})


def drop_duplicate_rows(df: DataFrame) -> DataFrame:
    """Keep one copy of rows equal in every column (null equals null)."""
    return df.dropDuplicates()
