import pytest
from pyspark.sql import functions as F

from tessera.operators import sales as ops
from tessera.plans import sales
from tessera.sources.tables import SCHEMAS
from tests.oracle import assert_same, duck

CASES = [
    ("seller_revenue_share", sales.SELLER_REVENUE_SHARE_SQL, True),
    ("build_sales_table", sales.BUILD_SALES_TABLE_SQL, False),
    ("daily_target_report", sales.DAILY_TARGET_REPORT_SQL, False),
    ("typed_sales", sales.TYPED_SALES_SQL, False),
    ("table_row_counts", sales.TABLE_ROW_COUNTS_SQL, False),
    ("orders_per_product", sales.ORDERS_PER_PRODUCT_SQL, False),
    ("products_sold", sales.PRODUCTS_SOLD_SQL, False),
    ("top_product_by_orders", sales.TOP_PRODUCT_BY_ORDERS_SQL, False),
    ("products_with_order_count", sales.PRODUCTS_WITH_ORDER_COUNT_SQL, False),
    ("top_product_by_pieces", sales.TOP_PRODUCT_BY_PIECES_SQL, False),
    ("daily_distinct_products", sales.DAILY_DISTINCT_PRODUCTS_SQL, True),
    ("order_revenue", sales.ORDER_REVENUE_SQL, False),
    ("revenue_summary", sales.REVENUE_SUMMARY_SQL, False),
    ("seller_revenue", sales.SELLER_REVENUE_SQL, True),
    ("quota_contribution", sales.QUOTA_CONTRIBUTION_SQL, False),
    ("runner_up_sellers", sales.RUNNER_UP_SELLERS_SQL, False),
    ("product_seller_pieces", sales.PRODUCT_SELLER_PIECES_SQL, False),
    ("product_seller_ranks", sales.PRODUCT_SELLER_RANKS_SQL, False),
    ("product_revenue", sales.PRODUCT_REVENUE_SQL, False),
    ("sorted_sales_head", sales.SORTED_SALES_HEAD_SQL, False),
    ("bill_letter_counts", sales.BILL_LETTER_COUNTS_SQL, False),
    ("bill_md5_chain", sales.BILL_MD5_CHAIN_SQL, False),
    ("bill_md5_iterate", sales.BILL_MD5_ITERATE_SQL, False),
    ("hash_bills", sales.HASH_BILLS_SQL, False),
    ("bill_hash_duplicates", sales.BILL_HASH_DUPLICATES_SQL, False),
]


@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_sales_job_matches_sql(spark, request, which, name, sql, ordered):
    data_dir = request.getfixturevalue(which)
    assert_same(getattr(sales, name)(spark, data_dir), duck(data_dir), sql, ordered=ordered)


def test_share_sums_to_100(spark, small_dir):
    total = sales.seller_revenue_share(spark, small_dir).agg(F.sum("pct")).first()[0]
    assert abs(total - 100.0) < 1e-9


def test_approx_distinct_within_10_percent(spark, small_dir):
    approx = {r["date"]: r["n"] for r in sales.approx_daily_distinct_products(spark, small_dir).collect()}
    exact = {r["date"]: r["n"] for r in ops.typed_sales(
        spark.read.parquet(f"{small_dir}/shop_orders.parquet"))
        .where("date is not null").groupBy("date")
        .agg(F.count_distinct("product_id").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    for d, n in exact.items():
        assert abs(approx[d] - n) <= 0.1 * n


def test_edge_cases(spark):
    orders = spark.createDataFrame(
        [(1, " 17 ", 1, "3"), (2, "x", 1, "3.0"), (3, None, 2, "2"), (4, "99", 2, "1")],
        "order_id bigint, product_id string, seller_id bigint, num_pieces_sold string")
    products = spark.createDataFrame([("17", "p", "10")],
                                     "product_id string, product_name string, price string")
    typed = ops.typed_sales(orders)
    assert [r.product_id for r in typed.orderBy("order_id").collect()] == [17, None, None, 99]
    summary = ops.revenue_summary(typed, ops.typed_products(products)).first()
    assert summary.total == 30 and summary.average == 7.5
    assert ops.products_sold(typed).first().n == 3


def test_runner_up_ties(spark):
    rev = spark.createDataFrame([(1, 9), (2, 9), (3, 5), (4, 1)], "seller_id bigint, revenue bigint")
    got = {r.side: (r.seller_id, r.revenue) for r in ops.runner_up_sellers(rev).collect()}
    assert got == {"second_highest": (2, 9), "second_lowest": (3, 5)}


def test_seller_ranks_flags(spark):
    sales_df = spark.createDataFrame(
        [(1, 1, 5), (2, 1, 5), (2, 2, 5), (3, 1, 9), (3, 2, 4)],
        "product_id bigint, seller_id bigint, num_pieces_sold bigint")
    rows = {(r.product_id, r.seller_id): r for r in ops.product_seller_ranks(sales_df).collect()}
    assert rows[(1, 1)].single_group and rows[(2, 2)].single_group
    assert rows[(3, 2)].second_is_least and not rows[(3, 1)].second_is_least


def test_md5_rounds(spark):
    df = spark.createDataFrame([(2, "nbAAnllA"), (4, "xyz"), (6, None)], "order_id bigint, bill_raw_text string")
    chained = ops.md5_chain_bills(df, 3).orderBy("order_id").collect()
    assert len(chained[0].chained) == 104 and chained[0].chained.startswith("nbAAnllA")
    hashed = ops.md5_iterate_bills(df, 3).orderBy("order_id").first()
    assert hashed.hashed == "cc824dc2e60b3a8cd8c6e0a4df296c0a"
    assert ops.md5_iterate_bills(df, 0).orderBy("order_id").first().hashed == "nbAAnllA"
    bills = {r.order_id: r.hashed_bill for r in ops.hash_bills(df).collect()}
    assert bills[4] == "xyz" and bills[6] is None


def test_dimension_join_without_broadcast_matches(spark, small_dir):
    import contextlib
    import io

    typed = ops.typed_sales(spark.read.parquet(f"{small_dir}/shop_orders.parquet"))
    # Make product 0 hold a third of all sale rows, as a hot key would.
    hot = typed.unionByName(typed.where("product_id = 0").limit(1)).unionByName(
        typed.withColumn("product_id", F.lit(0).cast("bigint")).limit(5000))
    products = ops.typed_products(spark.read.parquet(f"{small_dir}/shop_products.parquet"))
    broadcast = ops.revenue_by(hot, products, ["seller_id"])
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled = ops.revenue_by(hot, products, ["seller_id"])
        out = io.StringIO()
        with contextlib.redirect_stdout(out):
            shuffled.explain()
        shuffled_rows = shuffled.collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")
    assert sorted(broadcast.collect(), key=str) == sorted(shuffled_rows, key=str)
    assert "SortMergeJoin" in out.getvalue() or "ShuffledHashJoin" in out.getvalue()


def test_every_order_is_accepted_or_quarantined(spark, odd_dir, tmp_path):
    accepted = sales.build_sales_table(spark, odd_dir, str(tmp_path / "orders"), str(tmp_path / "quarantine"))
    rejected = spark.read.parquet(str(tmp_path / "quarantine"))
    ids = accepted.select("order_id").unionAll(rejected.select("order_id"))
    orders = spark.read.parquet(f"{odd_dir}/shop_orders.parquet").select("order_id").distinct()
    assert ids.count() == ids.distinct().count() == orders.count()
    assert rejected.where("size(reasons) = 0").count() == 0


def test_rejected_order_names_every_reason(spark):
    orders = spark.createDataFrame([(1, "7", 1, None, "x", "b"), (2, "8", 9, None, "3", "b")], SCHEMAS["shop_orders"])
    products = ops.typed_products(spark.createDataFrame([("7", "pen", "n/a")], SCHEMAS["shop_products"]))
    sellers = spark.createDataFrame([(1, "Ann", 5)], SCHEMAS["shop_sellers"])
    checked = ops.checked_orders(orders, products, sellers)
    found = {r.order_id: r.reasons for r in ops.rejected_orders(checked, orders.columns).collect()}
    assert found == {1: ["no date", "pieces not an integer", "product without price"],
                     2: ["no date", "unknown product", "unknown seller"]}
