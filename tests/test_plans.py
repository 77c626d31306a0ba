"""Plan shape checks: pruned scans, broadcast dimension joins, partial aggregation before
shuffles, and no Python evaluation anywhere in the jobs' plans."""

import contextlib
import io

import pytest

from tessera.plans import churn, names, sales, streams, text, trips

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas",
                "MapInPandas", "PythonMapInArrow")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


JOBS = [(sales, n) for n in ["seller_revenue_share", "product_revenue", "hash_bills",
                              "product_seller_ranks", "daily_distinct_products"]] + \
       [(text, n) for n in ["word_count_regex", "merge_partial_counts", "remove_stop_words"]] + \
       [(names, "names_by_initial")] + \
       [(churn, n) for n in ["churn_missing_counts", "churn_label_crosstab", "churn_label_density",
                             "churn_correlation_matrix", "churn_one_hot"]] + \
       [(trips, n) for n in ["trip_documents", "trip_hashed_features", "trip_cluster_cost",
                             "assign_trip_clusters"]] + \
       [(streams, "decode_trip_messages")]


@pytest.mark.parametrize("module,name", JOBS, ids=[j[1] for j in JOBS])
def test_no_python_in_plan(spark, small_dir, module, name):
    plan = plan_text(getattr(module, name)(spark, small_dir))
    assert not any(node in plan for node in PYTHON_NODES)


def test_flagship_prunes_and_broadcasts(spark, small_dir):
    plan = plan_text(sales.seller_revenue_share(spark, small_dir))
    assert "ReadSchema: struct<product_id:string,seller_id:bigint,num_pieces_sold:string>" in plan
    assert "ReadSchema: struct<product_id:string,price:string>" in plan
    assert "BroadcastHashJoin" in plan
    # Pieces are summed per (seller, product) on the map side before any shuffle.
    assert "partial_sum" in plan


def test_word_count_combines_before_shuffle(spark, small_dir):
    plan = plan_text(text.word_count_regex(spark, small_dir))
    assert "partial_count" in plan and "Exchange" in plan
    assert "ReadSchema: struct<value:string>" in plan


def test_seller_filter_reaches_scan(spark, small_dir):
    from pyspark.sql import functions as F
    df = sales.typed_sales(spark, small_dir).where(F.col("seller_id") == 3)
    plan = plan_text(df)
    assert "PushedFilters: [IsNotNull(seller_id), EqualTo(seller_id,3)]" in plan


def _order_scans(text: str) -> int:
    return sum(1 for line in text.splitlines()
               if line.strip().startswith("Location:") and "shop_orders" in line)


def test_revenue_summary_reads_sales_once(spark, small_dir):
    assert _order_scans(plan_text(sales.revenue_summary(spark, small_dir))) == 1


def test_share_total_reuses_the_revenue_shuffle(spark, small_dir):
    df = sales.seller_revenue_share(spark, small_dir)
    df.collect()
    # After execution the total's subquery reads the main aggregation's shuffle output.
    assert "ReusedExchange" in plan_text(df)
