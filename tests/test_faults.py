"""Odd inputs that jobs must take: unusual labels, times, totals and sessions."""

from __future__ import annotations

import os
import subprocess
import sys

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tessera.functions.parsing import parse_event_time
from tessera.operators import clean, features, ordering, profile, sales


@pytest.mark.parametrize("labels", [["No.", "a`b", "value"], [None, None, None]])
def test_crosstab_takes_any_label(spark, labels):
    df = spark.createDataFrame([("x", labels[0]), ("x", labels[1]), ("y", labels[2])], "c string, l string")
    rows = profile.label_crosstab(df, ["c"], "l").collect()
    known = {x for x in labels if x}
    assert len(rows) == 2 * len(known)
    assert {(r.value, r.label) for r in rows if r.n == 1} == {(v, x) for v, x in zip("xxy", labels) if x}


def test_times_with_a_trailing_line_break_are_null(spark):
    df = spark.createDataFrame([("4/3/2026 7:15:00\n",), ("2026-04-03T07:15:00\n",), ("4/3/2026 7:15:00",)], "t string")
    assert [r[0] is None for r in df.select(parse_event_time("t")).collect()] == [True, True, False]


def test_share_of_no_revenue_is_null(spark):
    orders = spark.createDataFrame([(1, 1, 0)], "product_id int, seller_id int, num_pieces_sold int")
    products = spark.createDataFrame([(1, 5)], "product_id int, price int")
    assert [r.pct for r in sales.seller_revenue_share(orders, products).collect()] == [None]


def test_mean_of_no_usable_value_is_null(spark):
    df = spark.createDataFrame([(float("nan"),), (None,)], "x double")
    assert [r.x for r in clean.impute_mean(df, ["x"]).collect()] == [None, None]


def test_indicators_of_values_that_differ_in_case(spark):
    df = spark.createDataFrame([("K1",), ("k1",), (None,)], "b string")
    rows = features.dummy_columns(df, "b").select(F.col("b_k1"), F.col("b_k1_2")).collect()
    assert [tuple(r) for r in rows] == [(1, 0), (0, 1), (0, 0)]


def test_jobs_run_without_a_preset_checkpoint_folder(small_dir):
    code = ("import sys; from tessera.session import build_session; from tessera.plans import churn, trips; "
            "s = build_session(master='local[2]'); "
            "assert churn.churn_score_customers(s, sys.argv[1]).count() and trips.assign_trip_sequence(s, sys.argv[1]).count()")
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    subprocess.run([sys.executable, "-c", code, small_dir], check=True, cwd=root, timeout=300)


def test_numbering_leaves_no_folder_behind(small_dir, tmp_path):
    code = ("import os, sys; from tessera.session import build_session; from tessera.plans import trips; "
            "s = build_session(master='local[2]', conf={'spark.checkpoint.dir': sys.argv[2]}); "
            "assert trips.assign_trip_sequence(s, sys.argv[1]).count() and os.listdir(sys.argv[2])")
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    subprocess.run([sys.executable, "-c", code, small_dir, str(tmp_path)], check=True, cwd=root, timeout=300)
    assert not list(tmp_path.rglob("*.parquet"))


def test_numbering_spreads_rows_over_as_many_ranges_as_the_input_has(spark):
    ids = spark.range(200_000).select(F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id")).alias("id"))
    rows = ids.repartition(20)
    sizes = ordering._in_ranges(rows, [F.col("id")], 20).groupBy("_range").agg(F.sum("_n")).collect()
    assert len(sizes) in (20, 21) and max(n for _, n in sizes) < 40_000 and sum(n for _, n in sizes) == 200_000
    numbered = ordering.number_rows(rows, [F.col("id")])
    assert numbered.agg(F.count_distinct("rank"), F.min("rank"), F.max("rank")).first() == (200_000, 1, 200_000)
    before = F.lag("id").over(Window.partitionBy(F.floor(F.col("rank") / 5000)).orderBy("rank"))
    assert numbered.select("id", before.alias("before")).where("id < before").count() == 0


def test_numbering_puts_nulls_last_and_takes_empty_tables(spark):
    rows = spark.createDataFrame([(None, "a"), (2, None), (2, None), (1, "b"), (None, None)], "n int, v string")
    got = ordering.number_rows(rows, [F.col("n"), F.col("v")]).orderBy("rank").collect()
    assert [tuple(r) for r in got] == [(1, 1, "b"), (2, 2, None), (3, 2, None), (4, None, "a"), (5, None, None)]
    assert ordering.number_rows(rows.limit(0), [F.col("n")]).count() == 0
