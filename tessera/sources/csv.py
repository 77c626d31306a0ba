"""CSV exports with a header row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_csv_text(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read a CSV export with a header, every column as text, white space kept.

    The schema is declared, so no inference pass runs over the files; an empty unquoted
    field reads as null and a quoted empty field as ''.
    """
    schema = T.StructType([T.StructField(c, T.StringType(), True) for c in columns])
    return (spark.read.schema(schema).option("header", "true")
            .option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false")
            .option("mode", "PERMISSIVE").csv(path))


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV export with a header and inferred column types (an extra pass)."""
    return spark.read.option("header", "true").option("inferSchema", "true").csv(path)
