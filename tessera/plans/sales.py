"""Sales star jobs over shop_orders, shop_products and shop_sellers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import sales as ops
from tessera.session import new_run_dir
from tessera.sources.tables import read_table


def _sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.typed_sales(read_table(spark, data_dir, "shop_orders"))


def _products(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.typed_products(read_table(spark, data_dir, "shop_products"))


def seller_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each seller's revenue and its percentage of all revenue, highest first."""
    return ops.seller_revenue_share(_sales(spark, data_dir), _products(spark, data_dir))


def typed_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale rows with product_id and num_pieces_sold read as integers (bad text to null)."""
    return _sales(spark, data_dir)


def build_sales_table(spark: SparkSession, data_dir: str, output: str | None = None,
                      quarantine: str | None = None) -> DataFrame:
    """Write the usable orders, priced and named, to ``output`` and the others with every reason to
    ``quarantine``, new folders both; returns the usable ones.

    Rows are checked before copies are dropped, so bill texts of usable orders are never shuffled
    for that.
    """
    run = new_run_dir(spark, "sales-table")
    output, quarantine = output or f"{run}/orders", quarantine or f"{run}/quarantine"
    raw = read_table(spark, data_dir, "shop_orders")
    checked = ops.checked_orders(raw, _products(spark, data_dir), read_table(spark, data_dir, "shop_sellers"))
    ops.accepted_orders(checked).write.parquet(output)
    ops.rejected_orders(checked, raw.columns).write.parquet(quarantine)
    return spark.read.parquet(output)


def daily_target_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pieces sold and percentage of the daily target per seller and day, idle days included."""
    return ops.daily_target_report(_sales(spark, data_dir), read_table(spark, data_dir, "shop_sellers"))


def product_abc_classes(spark: SparkSession, data_dir: str, a_pct: float = 80, b_pct: float = 95) -> DataFrame:
    """The catalog by revenue, best sellers first, in classes that bring in 80%, 15% and 5% of it."""
    return ops.abc_classes(_sales(spark, data_dir), read_table(spark, data_dir, "shop_products"), a_pct, b_pct)


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(name, n): row count of each table of the sales star, repeats included."""
    names = ["shop_orders", "shop_products", "shop_sellers"]
    return ops.table_counts({n: read_table(spark, data_dir, n) for n in names})


def orders_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """(product_id, n): sale rows per integer product id; a null id is one group."""
    return ops.orders_per_product(_sales(spark, data_dir))


def products_sold(spark: SparkSession, data_dir: str) -> DataFrame:
    """(n): distinct products sold, a null product counting as one value."""
    return ops.products_sold(_sales(spark, data_dir))


def top_product_by_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product value(s) with the most sale rows, all ties kept."""
    return ops.top_products_by_orders(_sales(spark, data_dir))


def products_with_order_count(spark: SparkSession, data_dir: str, n: int = 1) -> DataFrame:
    """Products that occur in exactly ``n`` sale rows."""
    return ops.products_with_count(_sales(spark, data_dir), n)


def top_product_by_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product value(s) with the largest piece total, all ties kept."""
    return ops.top_products_by_pieces(_sales(spark, data_dir))


def daily_distinct_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """(date, n): distinct products per sale date, by date with nulls first."""
    return ops.daily_distinct_products(_sales(spark, data_dir))


def approx_daily_distinct_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """(date, n): HyperLogLog++ estimate of distinct non-null products per date."""
    return ops.approx_products_sold_per_day(_sales(spark, data_dir))


def order_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """(order_id, seller_id, total_price) for every sale row whose product is in the catalog."""
    return ops.order_revenue(_sales(spark, data_dir), _products(spark, data_dir))


def revenue_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """(total, average): priced revenue and its mean over every sale row."""
    return ops.revenue_summary(_sales(spark, data_dir), _products(spark, data_dir))


def seller_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """(seller_id, revenue) over catalog-matched rows, highest first."""
    return ops.seller_revenue(_sales(spark, data_dir), _products(spark, data_dir))


def quota_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """(seller_id, avg_pct): mean share of the daily target one sale row's pieces make up."""
    return ops.quota_contribution(_sales(spark, data_dir),
                                  read_table(spark, data_dir, "shop_sellers"))


def runner_up_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The second-highest and second-lowest seller by revenue, ties taking separate places."""
    rev = ops.revenue_by(_sales(spark, data_dir), _products(spark, data_dir), ["seller_id"])
    return ops.runner_up_sellers(rev)


def product_seller_pieces(spark: SparkSession, data_dir: str, product_id: int = 0) -> DataFrame:
    """(seller_id, pieces, n) for the sale rows of one product (default the hot product 0)."""
    return ops.product_seller_pieces(_sales(spark, data_dir), product_id)


def product_seller_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense ranks of each product's sellers by pieces from both ends, with level flags."""
    return ops.product_seller_ranks(_sales(spark, data_dir))


def product_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """(product_id, product_name, n, pieces, revenue) per catalog product that sold."""
    return ops.product_revenue(_sales(spark, data_dir), _products(spark, data_dir))


def sorted_sales_head(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` typed sale rows with the most pieces, ties by order id."""
    order = [F.col("num_pieces_sold").desc_nulls_last(), F.col("order_id").asc()]
    return ops.sorted_head(_sales(spark, data_dir), order, n)


def bill_letter_counts(spark: SparkSession, data_dir: str, needle: str = "A") -> DataFrame:
    """(order_id, n): case-sensitive occurrences of ``needle`` in each bill."""
    return ops.letter_counts(read_table(spark, data_dir, "shop_orders"), needle)


def bill_md5_chain(spark: SparkSession, data_dir: str, rounds: int = 3) -> DataFrame:
    """(order_id, chained): ``rounds`` appended hex MD5 digests per bill."""
    return ops.md5_chain_bills(read_table(spark, data_dir, "shop_orders"), rounds)


def bill_md5_iterate(spark: SparkSession, data_dir: str, rounds: int = 3) -> DataFrame:
    """(order_id, hashed): the bill hashed ``rounds`` times with MD5."""
    return ops.md5_iterate_bills(read_table(spark, data_dir, "shop_orders"), rounds)


def hash_bills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every bill hashed: SHA-256 for odd order ids, else an MD5 chain of one round per 'A'."""
    return ops.hash_bills(read_table(spark, data_dir, "shop_orders"))


def bill_hash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """(n_rows, n_distinct, n_duplicates) over the hashed bills."""
    hashed = ops.hash_bills(read_table(spark, data_dir, "shop_orders"))
    return ops.duplicate_report(hashed, "hashed_bill")


# Expected results as DuckDB SQL for the jobs above, over views named after the tables.
# Integers are read as in the jobs: trimmed of ASCII white space, then sign and digits.
def _int(col: str) -> str:
    t = f"trim({col}, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))"
    return f"(CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS BIGINT) END)"


TYPED_SALES_SQL = f"""
SELECT order_id, {_int('product_id')} AS product_id, seller_id, date,
       {_int('num_pieces_sold')} AS num_pieces_sold, bill_raw_text
FROM shop_orders"""

TYPED_PRODUCTS_SQL = f"""
SELECT {_int('product_id')} AS product_id, product_name, {_int('price')} AS price
FROM shop_products"""

SELLER_REVENUE_SQL = f"""
WITH s AS ({TYPED_SALES_SQL}), p AS ({TYPED_PRODUCTS_SQL})
SELECT s.seller_id, CAST(SUM(s.num_pieces_sold * p.price) AS BIGINT) AS revenue
FROM s JOIN p ON s.product_id = p.product_id
GROUP BY s.seller_id
ORDER BY revenue DESC NULLS LAST, seller_id NULLS FIRST"""

SELLER_REVENUE_SHARE_SQL = f"""
WITH r AS ({SELLER_REVENUE_SQL})
SELECT seller_id, revenue, revenue * 100.0 / (SELECT SUM(revenue) FROM r) AS pct
FROM r ORDER BY revenue DESC NULLS LAST, seller_id NULLS FIRST"""

TABLE_ROW_COUNTS_SQL = """
SELECT 'shop_orders' AS name, COUNT(*) AS n FROM shop_orders
UNION ALL SELECT 'shop_products', COUNT(*) FROM shop_products
UNION ALL SELECT 'shop_sellers', COUNT(*) FROM shop_sellers"""

ORDERS_PER_PRODUCT_SQL = f"""
SELECT product_id, COUNT(*) AS n FROM ({TYPED_SALES_SQL}) GROUP BY product_id"""

PRODUCTS_SOLD_SQL = f"""
SELECT COUNT(*) AS n FROM (SELECT DISTINCT product_id FROM ({TYPED_SALES_SQL}))"""

TOP_PRODUCT_BY_ORDERS_SQL = f"""
WITH c AS ({ORDERS_PER_PRODUCT_SQL})
SELECT * FROM c WHERE n = (SELECT MAX(n) FROM c)"""

PRODUCTS_WITH_ORDER_COUNT_SQL = f"""
SELECT * FROM ({ORDERS_PER_PRODUCT_SQL}) WHERE n = 1"""

TOP_PRODUCT_BY_PIECES_SQL = f"""
WITH c AS (SELECT product_id, CAST(SUM(num_pieces_sold) AS BIGINT) AS pieces
           FROM ({TYPED_SALES_SQL}) GROUP BY product_id)
SELECT * FROM c WHERE pieces = (SELECT MAX(pieces) FROM c)"""

DAILY_DISTINCT_PRODUCTS_SQL = f"""
SELECT date, COUNT(*) AS n
FROM (SELECT DISTINCT date, product_id FROM ({TYPED_SALES_SQL}))
GROUP BY date ORDER BY date NULLS FIRST"""

ORDER_REVENUE_SQL = f"""
SELECT s.order_id, s.seller_id, s.num_pieces_sold * p.price AS total_price
FROM ({TYPED_SALES_SQL}) s JOIN ({TYPED_PRODUCTS_SQL}) p ON s.product_id = p.product_id"""

REVENUE_SUMMARY_SQL = f"""
WITH t AS (SELECT CAST(SUM(total_price) AS BIGINT) AS total FROM ({ORDER_REVENUE_SQL}))
SELECT total, total / (SELECT COUNT(*) FROM shop_orders) AS average FROM t"""

QUOTA_CONTRIBUTION_SQL = f"""
SELECT s.seller_id,
       AVG(s.num_pieces_sold * 100.0 / NULLIF(d.daily_target, 0)) AS avg_pct
FROM ({TYPED_SALES_SQL}) s JOIN shop_sellers d ON s.seller_id = d.seller_id
GROUP BY s.seller_id"""

RUNNER_UP_SELLERS_SQL = f"""
WITH r AS (SELECT seller_id, revenue,
                  ROW_NUMBER() OVER (ORDER BY revenue DESC, seller_id ASC) AS hi,
                  ROW_NUMBER() OVER (ORDER BY revenue ASC, seller_id DESC) AS lo
           FROM ({SELLER_REVENUE_SQL})
           WHERE seller_id IS NOT NULL AND revenue IS NOT NULL)
SELECT 'second_highest' AS side, seller_id, revenue FROM r WHERE hi = 2
UNION ALL
SELECT 'second_lowest', seller_id, revenue FROM r WHERE lo = 2"""

PRODUCT_SELLER_PIECES_SQL = f"""
SELECT seller_id, CAST(SUM(num_pieces_sold) AS BIGINT) AS pieces, COUNT(*) AS n
FROM ({TYPED_SALES_SQL}) WHERE product_id = 0 GROUP BY seller_id"""

PRODUCT_SELLER_RANKS_SQL = f"""
WITH p AS (SELECT product_id, seller_id, CAST(SUM(num_pieces_sold) AS BIGINT) AS pieces
           FROM ({TYPED_SALES_SQL})
           WHERE product_id IS NOT NULL AND seller_id IS NOT NULL
           GROUP BY product_id, seller_id HAVING SUM(num_pieces_sold) IS NOT NULL),
r AS (SELECT *, CAST(DENSE_RANK() OVER (PARTITION BY product_id ORDER BY pieces DESC) AS INT)
                AS rank_high,
               CAST(DENSE_RANK() OVER (PARTITION BY product_id ORDER BY pieces ASC) AS INT)
                AS rank_low
      FROM p)
SELECT product_id, seller_id, pieces, rank_high, rank_low,
       MAX(rank_high) OVER (PARTITION BY product_id) = 1 AS single_group,
       rank_high = 2 AND rank_low = 1 AS second_is_least
FROM r"""

PRODUCT_REVENUE_SQL = f"""
SELECT p.product_id, p.product_name, COUNT(*) AS n,
       CAST(SUM(s.num_pieces_sold) AS BIGINT) AS pieces,
       CAST(SUM(s.num_pieces_sold * p.price) AS BIGINT) AS revenue
FROM ({TYPED_SALES_SQL}) s JOIN ({TYPED_PRODUCTS_SQL}) p ON s.product_id = p.product_id
GROUP BY p.product_id, p.product_name"""

SORTED_SALES_HEAD_SQL = f"""
SELECT * FROM ({TYPED_SALES_SQL})
ORDER BY num_pieces_sold DESC NULLS LAST, order_id ASC LIMIT 20"""

BILL_LETTER_COUNTS_SQL = """
SELECT order_id, CAST((length(bill_raw_text) - length(replace(bill_raw_text, 'A', '')))
                      AS BIGINT) AS n
FROM shop_orders"""

_CHAIN = ("list_reduce(list_prepend(bill_raw_text, list_transform(range({k}), lambda x: '')), "
          "lambda a, x: a || md5(a))")
_ITER = ("list_reduce(list_prepend(bill_raw_text, list_transform(range({k}), lambda x: '')), "
         "lambda a, x: md5(a))")

BILL_MD5_CHAIN_SQL = f"""
SELECT order_id, {_CHAIN.format(k=3)} AS chained FROM shop_orders"""

BILL_MD5_ITERATE_SQL = f"""
SELECT order_id, {_ITER.format(k=3)} AS hashed FROM shop_orders"""

_A_COUNT = "(length(bill_raw_text) - length(replace(bill_raw_text, 'A', '')))"

HASH_BILLS_SQL = f"""
SELECT order_id, bill_raw_text,
       CASE WHEN order_id % 2 = 1 THEN sha256(bill_raw_text)
            ELSE {_CHAIN.format(k=_A_COUNT)} END AS hashed_bill
FROM shop_orders"""

BILL_HASH_DUPLICATES_SQL = f"""
SELECT COUNT(*) AS n_rows, COUNT(DISTINCT hashed_bill) + MAX(CASE WHEN hashed_bill IS NULL
       THEN 1 ELSE 0 END) AS n_distinct,
       COUNT(*) - COUNT(DISTINCT hashed_bill) - MAX(CASE WHEN hashed_bill IS NULL
       THEN 1 ELSE 0 END) AS n_duplicates
FROM ({HASH_BILLS_SQL})"""

BUILD_SALES_TABLE_SQL = f"""
SELECT DISTINCT order_id, date, product_id, product_name, seller_id, seller_name, num_pieces_sold AS pieces,
       num_pieces_sold * price AS revenue
FROM ({TYPED_SALES_SQL}) JOIN ({TYPED_PRODUCTS_SQL}) USING (product_id) JOIN shop_sellers USING (seller_id)
WHERE date IS NOT NULL AND num_pieces_sold IS NOT NULL AND price IS NOT NULL"""

DAILY_TARGET_REPORT_SQL = f"""
WITH sold AS (SELECT DISTINCT order_id, seller_id, date, num_pieces_sold FROM ({TYPED_SALES_SQL}))
SELECT s.seller_id, d.date, s.daily_target, CAST(coalesce(sum(num_pieces_sold), 0) AS BIGINT) AS pieces,
       CASE WHEN s.daily_target <> 0 THEN 100.0 * coalesce(sum(num_pieces_sold), 0)::DOUBLE / s.daily_target END AS pct
FROM shop_sellers s CROSS JOIN (SELECT DISTINCT date FROM shop_orders WHERE date IS NOT NULL) d
LEFT JOIN sold ON sold.seller_id = s.seller_id AND sold.date = d.date
GROUP BY s.seller_id, d.date, s.daily_target"""

PRODUCT_ABC_CLASSES_SQL = f"""
WITH s AS (SELECT product_id, SUM(num_pieces_sold) AS pieces
           FROM (SELECT DISTINCT ON (order_id) * FROM ({TYPED_SALES_SQL})) GROUP BY product_id),
p AS (SELECT product_id, product_name, {_int('product_id')} AS id, {_int('price')} AS price FROM shop_products),
r AS (SELECT p.product_id, product_name, CAST(COALESCE(pieces * price, 0) AS BIGINT) AS revenue
      FROM p LEFT JOIN s ON s.product_id = p.id),
c AS (SELECT *, ROW_NUMBER() OVER w AS rank, SUM(revenue) OVER w AS so_far, SUM(revenue) OVER () AS whole
      FROM r WINDOW w AS (ORDER BY revenue DESC, product_id ROWS UNBOUNDED PRECEDING))
SELECT product_id, product_name, revenue, rank, CASE WHEN whole > 0 THEN 100.0 * so_far / whole END AS cum_pct,
       CASE WHEN whole > 0 THEN CASE WHEN (so_far - revenue) * 100 < whole * 80 THEN 'A'
                                     WHEN (so_far - revenue) * 100 < whole * 95 THEN 'B' ELSE 'C' END END AS class
FROM c"""
