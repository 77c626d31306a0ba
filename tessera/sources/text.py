"""Text files in and out: one row per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of every file under ``path`` as (value); blank lines included."""
    return spark.read.option("recursiveFileLookup", "true").text(path)


def write_lines(df: DataFrame, col: str, path: str) -> None:
    """Write one column as text lines into a new folder; fails if it already exists."""
    df.select(F.col(col).alias("value")).write.mode("errorifexists").text(path)
