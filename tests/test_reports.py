"""Reports and indexes over the whole tables against SQL, and on small tables that show their rules."""

from __future__ import annotations

import pytest

from tessera.operators import profile, sales as sales_ops, wordcount
from tessera.plans import churn, sales, text
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("job, sql", [
    (sales.product_abc_classes, sales.PRODUCT_ABC_CLASSES_SQL),
    (churn.churn_survival_curve, churn.CHURN_SURVIVAL_CURVE_SQL),
    (text.build_text_index, text.BUILD_TEXT_INDEX_SQL)])
def test_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), duck(folder), sql)


def test_abc_classes(spark):
    orders = [(1, 1, 8), (1, 1, 8), (2, 2, 1), (3, 2, None), (4, 3, 1), (5, 9, 99)]
    orders = spark.createDataFrame(orders, "order_id long, product_id long, num_pieces_sold long")
    products = spark.createDataFrame([("1", "a", "10"), (" 2", "b", "15"), ("3", "c", "5"), ("x", "d", "5")],
                                     "product_id string, product_name string, price string")
    found = sorted(sales_ops.abc_classes(orders, products).collect(), key=lambda r: r["rank"])
    assert [(r.product_name, r.revenue, r.cum_pct, r["class"]) for r in found] == [
        ("a", 80, 80.0, "A"), ("b", 15, 95.0, "B"), ("c", 5, 100.0, "C"), ("d", 0, 100.0, "C")]
    assert {r["class"] for r in sales_ops.abc_classes(orders.limit(0), products).collect()} == {None}


def test_survival_curve(spark):
    rows = spark.createDataFrame([("x", 1.0, True), ("x", 1.0, False), ("x", 2.0, False), ("x", 3.0, True)], "g string, t double, gone boolean")
    found = sorted(map(tuple, profile.survival_curve(rows, "g", "t", "gone").collect()))
    assert found == [("x", 1.0, 4, 1, 0.75), ("x", 2.0, 2, 0, 0.75), ("x", 3.0, 1, 1, 0.0)]


def test_text_index(spark):
    lines = spark.createDataFrame([("f", 2, "Cat, cat!"), ("f", 1, "the CAT"), ("g", 1, "and the")], "path string, line_no int, value string")
    assert [tuple(r) for r in wordcount.text_index(lines).collect()] == [("cat", "f", 3, [1, 2])]
