"""Compare a Spark result with DuckDB SQL stating the expected results over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ["shop_orders", "shop_products", "shop_sellers", "churn_customers",
          "ride_pickups", "ride_messages", "text_lines", "partial_counts", "company_names"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def rows_of(values, digits: int = 6):
    return sorted((tuple(_norm(x, digits) for x in r) for r in values),
                  key=lambda r: tuple((x is None, str(type(x)), str(x)) for x in r))


def assert_same(spark_df, con, sql: str, digits: int = 6, ordered: bool = False):
    got = [tuple(r) for r in spark_df.collect()]
    want = con.execute(sql).fetchall()
    if ordered:
        assert [tuple(_norm(x, digits) for x in r) for r in got] == \
            [tuple(_norm(x, digits) for x in r) for r in want]
    else:
        assert rows_of(got, digits) == rows_of(want, digits)
