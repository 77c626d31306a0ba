"""Sales star operators: typing, pricing, revenue, shares, rankings and bill hashes.

Text ids, piece counts and prices are read as integers first (bad text becomes null).
Revenue per group is pre-aggregated by (group, product) before it meets the catalog, so
the join sees one row per pair instead of one per sale, and a hot product is combined on
the map side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.hashing import bill_hash, count_occurrences, md5_append_chain, md5_iterate
from tessera.functions.parsing import read_integer


def typed_sales(orders: DataFrame) -> DataFrame:
    """Read product_id and num_pieces_sold as integers in place."""
    return orders.withColumns({
        "product_id": read_integer("product_id"),
        "num_pieces_sold": read_integer("num_pieces_sold"),
    })


def typed_products(products: DataFrame) -> DataFrame:
    return products.withColumns({"product_id": read_integer("product_id"),
                                 "price": read_integer("price")})


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row (name, n) per table; every row counts."""
    parts = [df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("name"), "n")
             for name, df in tables.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def orders_per_product(sales: DataFrame) -> DataFrame:
    """Sale rows per integer product id; a null id is one group."""
    return sales.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))


def products_sold(sales: DataFrame) -> DataFrame:
    """Distinct product values sold, null counting as one value when present."""
    return (sales.select("product_id").distinct()
            .agg(F.count(F.lit(1)).alias("n")))


def approx_products_sold_per_day(sales: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null products per non-null date.

    State per date is a fixed-size sketch, so the cost does not grow with the number of
    distinct products. ``rsd`` is the target relative standard deviation.
    """
    return (sales.where(F.col("date").isNotNull())
            .groupBy("date")
            .agg(F.approx_count_distinct("product_id", rsd).cast("bigint").alias("n")))


def daily_distinct_products(sales: DataFrame) -> DataFrame:
    """Distinct products per date (null product counts as a value), by date, nulls first."""
    return (sales.select("date", "product_id").distinct()
            .groupBy("date").agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.col("date").asc_nulls_first()))


def ties_at_max(df: DataFrame, value: str) -> DataFrame:
    """Rows whose ``value`` equals the column's largest non-null value (all ties)."""
    top = df.select(F.max(value)).scalar()
    return df.where(F.col(value) == top)


def top_products_by_orders(sales: DataFrame) -> DataFrame:
    return ties_at_max(orders_per_product(sales), "n")


def products_with_count(sales: DataFrame, n: int = 1) -> DataFrame:
    return orders_per_product(sales).where(F.col("n") == n)


def pieces_per_product(sales: DataFrame) -> DataFrame:
    return sales.groupBy("product_id").agg(F.sum("num_pieces_sold").alias("pieces"))


def top_products_by_pieces(sales: DataFrame) -> DataFrame:
    return ties_at_max(pieces_per_product(sales), "pieces")


def order_revenue(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Inner join on the integer product id; total_price = pieces x price per sale row."""
    priced = sales.select("order_id", "seller_id", "product_id",
                                         "num_pieces_sold").join(products.select("product_id", "price"), "product_id")
    return priced.select("order_id", "seller_id",
                         (F.col("num_pieces_sold") * F.col("price")).alias("total_price"))


def revenue_by(sales: DataFrame, products: DataFrame, keys: list[str]) -> DataFrame:
    """Revenue (sum of pieces x price over catalog-matched rows) per group of ``keys``.

    Pieces are summed per (keys, product) first, so the catalog join handles one row per
    pair; a product's price multiplies its piece total, which equals the sum of its line
    values, and a group with no priced, non-null line stays null.
    """
    pre = (sales.where(F.col("product_id").isNotNull())
           .groupBy(*keys, "product_id")
           .agg(F.sum("num_pieces_sold").alias("pieces")))
    priced = pre.join(products.select("product_id", "price"), "product_id")
    return priced.groupBy(*keys).agg(
        F.sum(F.col("pieces") * F.col("price")).alias("revenue"))


def seller_revenue(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue per seller (null seller is a group), highest first, then seller_id."""
    return (revenue_by(sales, products, ["seller_id"])
            .orderBy(F.col("revenue").desc_nulls_last(), F.col("seller_id").asc_nulls_first()))


def seller_revenue_share(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Seller revenue and its percentage of all revenue; the total is a scalar subquery,
    evaluated once and broadcast as a literal."""
    rev = revenue_by(sales, products, ["seller_id"])
    total = rev.select(F.sum("revenue")).scalar()
    return (rev.select("seller_id", "revenue",
                       F.try_divide(F.col("revenue") * 100.0, total).alias("pct"))
            .orderBy(F.col("revenue").desc_nulls_last(), F.col("seller_id").asc_nulls_first()))


def revenue_summary(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Total priced revenue, and that total divided by every sale row before the join.

    One scan: rows and pieces are counted per product (a null or unknown product is a
    group too), the catalog is left-joined to that small table, and one aggregate gives
    both the priced total and the count of all sale rows.
    """
    per_product = sales.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("_rows"), F.sum("num_pieces_sold").alias("_pieces"))
    priced = per_product.join(products.select("product_id", "price"),
                            "product_id", "left")
    totals = priced.agg(F.sum(F.col("_pieces") * F.col("price")).alias("total"),
                        F.sum("_rows").alias("_n"))
    return totals.select(
        "total",
        F.try_divide(F.col("total").cast("double"), F.col("_n").cast("double")).alias("average"))


def quota_contribution(sales: DataFrame, sellers: DataFrame) -> DataFrame:
    """Per seller, mean of 100 x pieces / daily_target over rows with a known seller.

    The target is constant for a seller, so mean pieces are taken before the join.
    """
    pieces = sales.groupBy("seller_id").agg(F.avg("num_pieces_sold").alias("pieces"))
    target = F.when(F.col("daily_target") != 0, F.col("daily_target"))
    return (pieces.join(sellers.select("seller_id", "daily_target"), "seller_id")
            .select("seller_id", F.try_divide(F.col("pieces") * 100.0, target).alias("avg_pct")))


def runner_up_sellers(revenue: DataFrame, position: int = 2) -> DataFrame:
    """The seller at ``position`` from the top and from the bottom of the order
    (revenue desc, seller_id asc); ties take separate places."""
    ranked = revenue.where(F.col("seller_id").isNotNull() & F.col("revenue").isNotNull())
    high = (ranked.orderBy(F.col("revenue").desc(), F.col("seller_id").asc())
            .offset(position - 1).limit(1)
            .select(F.lit("second_highest").alias("side"), "seller_id", "revenue"))
    low = (ranked.orderBy(F.col("revenue").asc(), F.col("seller_id").desc())
           .offset(position - 1).limit(1)
           .select(F.lit("second_lowest").alias("side"), "seller_id", "revenue"))
    return high.unionByName(low)


def product_seller_pieces(sales: DataFrame, product_id: int = 0) -> DataFrame:
    """Pieces and sale rows per seller of one product (the filter reaches the scan)."""
    return (sales.where(F.col("product_id") == product_id)
            .groupBy("seller_id")
            .agg(F.sum("num_pieces_sold").alias("pieces"), F.count(F.lit(1)).alias("n")))


def product_seller_ranks(sales: DataFrame) -> DataFrame:
    """Dense ranks of each product's sellers by pieces, from both ends.

    The windows run over (product, seller) totals, so a hot product is one window
    partition of at most as many rows as it has sellers.
    """
    pairs = (sales.where(F.col("product_id").isNotNull() & F.col("seller_id").isNotNull())
             .groupBy("product_id", "seller_id")
             .agg(F.sum("num_pieces_sold").alias("pieces"))
             .where(F.col("pieces").isNotNull()))
    by_product = Window.partitionBy("product_id")
    high = F.dense_rank().over(by_product.orderBy(F.col("pieces").desc()))
    low = F.dense_rank().over(by_product.orderBy(F.col("pieces").asc()))
    ranked = pairs.select("product_id", "seller_id", "pieces",
                          high.cast("int").alias("rank_high"),
                          low.cast("int").alias("rank_low"))
    levels = F.max("rank_high").over(by_product)
    return ranked.select(
        "product_id", "seller_id", "pieces", "rank_high", "rank_low",
        (levels == 1).alias("single_group"),
        ((F.col("rank_high") == 2) & (F.col("rank_low") == 1)).alias("second_is_least"))


def product_revenue(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Joined rows, pieces and revenue per catalog product."""
    pre = (sales.where(F.col("product_id").isNotNull())
           .groupBy("product_id")
           .agg(F.count(F.lit(1)).alias("n"), F.sum("num_pieces_sold").alias("pieces")))
    joined = pre.join(products.select("product_id", "product_name", "price"),
                            "product_id")
    return joined.select("product_id", "product_name", "n", "pieces",
                         (F.col("pieces") * F.col("price")).alias("revenue"))


def checked_orders(sales: DataFrame, products: DataFrame, sellers: DataFrame) -> DataFrame:
    """Untyped sale rows with their integers, both catalogs' columns and ``reasons``, the list of
    conditions that a row fails."""
    catalog = products.select(F.col("product_id").alias("product"), "product_name", "price", F.lit(True).alias("known_product"))
    people = sellers.select("seller_id", "seller_name", F.lit(True).alias("known_seller"))
    rows = (sales.withColumns({"product": read_integer("product_id"), "pieces": read_integer("num_pieces_sold")})
            .join(catalog, "product", "left").join(people, "seller_id", "left"))
    failed = {
        "no date": F.col("date").isNull(),
        "pieces not an integer": F.col("pieces").isNull(),
        "unknown product": F.col("known_product").isNull(),
        "product without price": F.col("known_product").isNotNull() & F.col("price").isNull(),
        "unknown seller": F.col("known_seller").isNull(),
    }
    return rows.withColumn("reasons", F.array_compact(F.array(*[F.when(c, name) for name, c in failed.items()])))


def accepted_orders(checked: DataFrame) -> DataFrame:
    """Orders that fail no condition, each once, typed, named and priced."""
    good = checked.where(F.size("reasons") == 0)
    return good.select("order_id", "date", F.col("product").alias("product_id"), "product_name", "seller_id",
                       "seller_name", "pieces", (F.col("pieces") * F.col("price")).alias("revenue")).dropDuplicates(["order_id"])


def rejected_orders(checked: DataFrame, columns: list[str]) -> DataFrame:
    """Orders that fail a condition, each once, with their original ``columns`` and the reasons."""
    return checked.where(F.size("reasons") > 0).select(*columns, "reasons").dropDuplicates(["order_id"])


def daily_target_report(sales: DataFrame, sellers: DataFrame) -> DataFrame:
    """Pieces and share of the daily target of every seller on every day of the sales.

    The days, one value for each calendar day, are a scalar subquery that each seller's row is
    exploded over. Copies of an order count once.
    """
    days = sales.select(F.array_sort(F.collect_set("date"))).scalar()
    sold = (sales.select("order_id", "seller_id", "date", "num_pieces_sold").dropDuplicates(["order_id"])
            .groupBy("seller_id", "date").agg(F.sum("num_pieces_sold").alias("pieces")))
    grid = sellers.select("seller_id", "daily_target", F.explode(days).alias("date"))
    pieces = F.coalesce("pieces", F.lit(0).cast("bigint"))
    return grid.join(sold, ["seller_id", "date"], "left").select(
        "seller_id", "date", "daily_target", pieces.alias("pieces"),
        F.try_divide(pieces * 100.0, F.col("daily_target").cast("double")).alias("pct"))


def sorted_head(df: DataFrame, order_by: list, n: int) -> DataFrame:
    """First ``n`` rows of a total order (a top-k: each task keeps only its best n)."""
    return df.orderBy(*order_by).limit(n)


def letter_counts(sales: DataFrame, needle: str = "A") -> DataFrame:
    return sales.select("order_id", count_occurrences("bill_raw_text", needle).alias("n"))


def md5_chain_bills(sales: DataFrame, rounds: int = 3) -> DataFrame:
    return sales.select("order_id", md5_append_chain("bill_raw_text", rounds).alias("chained"))


def md5_iterate_bills(sales: DataFrame, rounds: int = 3) -> DataFrame:
    return sales.select("order_id", md5_iterate("bill_raw_text", rounds).alias("hashed"))


def hash_bills(sales: DataFrame, needle: str = "A") -> DataFrame:
    return sales.select("order_id", "bill_raw_text",
                        bill_hash("order_id", "bill_raw_text", needle).alias("hashed_bill"))


def duplicate_report(df: DataFrame, col: str) -> DataFrame:
    """Row count, distinct values of ``col`` (null is one value) and their difference.

    Values are compared by digest, so long texts aren't shuffled.
    """
    per_value = df.groupBy(F.sha2(F.col(col).cast("string"), 256)).agg(F.count(F.lit(1)).alias("_n"))
    return per_value.agg(F.sum("_n").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct")) \
        .select(F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
                F.col("n_distinct").cast("bigint"),
                (F.coalesce("n_rows", F.lit(0)) - F.col("n_distinct")).cast("bigint")
                .alias("n_duplicates"))


def abc_classes(sales: DataFrame, products: DataFrame, a_pct: float = 80, b_pct: float = 95) -> DataFrame:
    """Every catalog row with its revenue, rank, cumulative share of all revenue and class.

    ``products`` keeps its text ids. Products that together bring in ``a_pct`` of all revenue are A, those
    up to ``b_pct`` B, all others C. Orders are summed per product first; only the catalog, which doesn't
    grow with the orders, is ranked in one task.
    """
    orders = sales.select("order_id", F.col("product_id").alias("id"), "num_pieces_sold").dropDuplicates(["order_id"])
    pieces = orders.groupBy("id").agg(F.sum("num_pieces_sold").alias("pieces"))
    catalog = products.select("product_id", "product_name", read_integer("product_id").alias("id"), read_integer("price").alias("price"))
    revenue = F.coalesce(F.col("pieces") * F.col("price"), F.lit(0)).cast("long")
    rows = catalog.join(pieces, "id", "left").select("product_id", "product_name", revenue.alias("revenue"))
    ranked = Window.orderBy(F.desc("revenue"), "product_id")
    whole, so_far = F.sum("revenue").over(Window.partitionBy()), F.sum("revenue").over(ranked.rowsBetween(Window.unboundedPreceding, 0))
    rows = rows.select("*", F.row_number().over(ranked).cast("long").alias("rank"), so_far.alias("so_far"), whole.alias("whole"))
    better = (F.col("so_far") - F.col("revenue")) * 100
    kind = F.when(better < F.col("whole") * a_pct, "A").when(better < F.col("whole") * b_pct, "B").otherwise("C")
    return rows.select("product_id", "product_name", "revenue", "rank",
                       F.when(F.col("whole") > 0, F.col("so_far") * 100 / F.col("whole")).alias("cum_pct"),
                       F.when(F.col("whole") > 0, kind).alias("class"))
