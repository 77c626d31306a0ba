"""Jobs over the ordered list of company names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import names as ops
from tessera.sources.tables import read_table


def _names(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "company_names")


def names_in_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """(rank, pos, value): names numbered 1..n in position order, every entry kept."""
    return ops.names_in_order(_names(spark, data_dir))


def uppercase_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """(pos, value) with full Unicode upper-casing."""
    return ops.uppercase_names(_names(spark, data_dir))


def drop_empty_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names that are non-null and non-empty (' ' counts as non-empty)."""
    return ops.non_empty(_names(spark, data_dir)).select("pos", "value")


def nth_nonempty_name(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The ``n``-th non-empty name in position order (no row when there are fewer)."""
    return ops.nth_item(ops.non_empty(_names(spark, data_dir)), "pos", n).select("pos", "value")


def names_by_initial(spark: SparkSession, data_dir: str) -> DataFrame:
    """(initial, values): upper-cased names grouped by first code point, sorted, repeats kept."""
    return ops.group_by_initial(_names(spark, data_dir))


NAMES_IN_ORDER_SQL = """
SELECT ROW_NUMBER() OVER (ORDER BY pos) AS rank, pos, value FROM company_names"""

DROP_EMPTY_NAMES_SQL = """
SELECT pos, value FROM company_names WHERE length(value) > 0"""

NTH_NONEMPTY_NAME_SQL = """
SELECT pos, value FROM company_names WHERE length(value) > 0 ORDER BY pos LIMIT 1 OFFSET 19"""

UPPERCASE_NAMES_SQL = """
SELECT pos, upper(replace(value, 'ß', 'SS')) AS value FROM company_names"""

NAMES_BY_INITIAL_SQL = """
WITH u AS (SELECT upper(replace(value, 'ß', 'SS')) AS v FROM company_names
           WHERE length(value) > 0)
SELECT substring(v, 1, 1) AS initial, list_sort(list(v)) AS "values"
FROM u GROUP BY substring(v, 1, 1)"""
