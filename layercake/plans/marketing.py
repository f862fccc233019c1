"""Reports for selling more: products bought together and scores of buying customers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from layercake import functions as fx
from layercake.operators.dimensional import assign_surrogate_keys, hot_keys, lookup_surrogate_keys
from layercake.operators.ranking import rank_desc
from layercake.plans.gold import STAR_CTES_SQL, Star
from layercake.plans.silver import SILVER_PRODUCTS_SQL
from layercake.session import materialize

#: Products of one order that are paired up by one task.
BASKET_PART = 256
SCORES = 5
#: Companions of a product, and products recommended to a customer.
COMPANIONS = 10
RECOMMENDED = 10


def ordered_products(sales: DataFrame, product: Column | None = None) -> DataFrame:
    """(order_number, product) of each line, with the cleansed product key unless another ``product`` is given.

    Lines without either are left out.
    """
    product = fx.match_key("sls_prd_key") if product is None else product
    return sales.select(F.col("sls_ord_num").alias("order_number"), product.alias("product")).dropna()


def baskets(sales: DataFrame, product: Column | None = None) -> DataFrame:
    """Each order's distinct products: (order_number, products, whole). Evaluated once.

    An ordinary order is one row (``whole``), and its lines are shuffled once. An order that holds a large
    share of all lines is never gathered: it has a row for each product.
    """
    lines = ordered_products(sales, product)
    hot = hot_keys(lines, [F.col("order_number")])[0]
    dominant = F.col("order_number").isin(hot) if hot else F.lit(False)
    ordinary = lines.where(~dominant).groupBy("order_number").agg(F.sort_array(F.collect_set("product")).alias("products"))
    single = lines.where(dominant).distinct().select("order_number", F.array("product").alias("products"))
    return materialize(ordinary.withColumn("whole", F.lit(True)).unionByName(single.withColumn("whole", F.lit(False))))


def product_pairs(orders: DataFrame, part: int = BASKET_PART) -> DataFrame:
    """(product_a, product_b, orders): in how many of the ``orders`` (see :func:`baskets`) two products stand together.

    The products of an ordinary order are paired up inside their row. An order with more than ``part``
    products is cut into parts by product hash, and every two parts meet in a group of their own. So
    the pairs of one huge order are made by many tasks.
    """
    small = F.col("whole") & (F.size("products") <= part)
    inside = orders.where(small & (F.size("products") > 1)).select("products", F.posexplode("products").alias("place", "product_a")).select(
        "product_a", F.explode(F.slice("products", F.col("place") + 2, F.size("products"))).alias("product_b"))
    huge = orders.where(~small).select("order_number", F.explode("products").alias("product"))
    return inside.unionByName(_pairs_by_parts(huge, part)).groupBy("product_a", "product_b").agg(F.count("*").alias("orders"))


def _pairs_by_parts(lines: DataFrame, part: int) -> DataFrame:
    """(product_a, product_b) for each order and two of its products, every two parts of an order in their own group."""
    sizes = lines.groupBy("order_number").agg(F.ceil(F.count("*") / part).cast("int").alias("parts"))
    dealt = lines.join(sizes, "order_number").select("order_number", "product", "parts", F.pmod(F.xxhash64("product"), "parts").cast("int").alias("own"))
    # The first product comes from the lower part of the two, the second from the higher one.
    first = dealt.select("order_number", F.col("own").alias("low"), F.explode(F.sequence("own", F.col("parts") - 1)).alias("high"), F.col("product").alias("one"))
    second = dealt.select("order_number", F.explode(F.sequence(F.lit(0), "own")).alias("low"), F.col("own").alias("high"), F.col("product").alias("other"))
    together = first.join(second, ["order_number", "low", "high"]).where((F.col("low") < F.col("high")) | (F.col("one") < F.col("other")))
    return together.select(F.least("one", "other").alias("product_a"), F.greatest("one", "other").alias("product_b"))


def products_bought_together(sales: DataFrame) -> DataFrame:
    """Every pair of products that some order holds, and how much more often than by chance (``lift``).

    ``orders_a`` and ``orders_b`` count the orders with each product. A product counts once in an
    order, however many lines, units or spellings it has there.
    """
    orders = baskets(sales)
    alone = orders.select(F.explode("products").alias("product")).groupBy("product").agg(F.count("*").alias("n"))
    everything = orders.agg(F.count_if("whole") + F.count_distinct(F.when(~F.col("whole"), F.col("order_number")))).first()[0]
    return product_pairs(orders).join(
        alone.select(F.col("product").alias("product_a"), F.col("n").alias("orders_a")), "product_a").join(
        alone.select(F.col("product").alias("product_b"), F.col("n").alias("orders_b")), "product_b").select(
        "product_a", "product_b", "orders", "orders_a", "orders_b",
        # Multiplied as floating point, because the counts of two popular products exceed 64 bits.
        (F.col("orders").cast("double") * F.lit(float(everything)) / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift"))


def numbered_products(sales: DataFrame, products: DataFrame) -> DataFrame:
    """(product_number, number) of every product that is on offer or was sold.

    Numbers follow the order of the product numbers. A product that is not among ``products`` has a negative one.
    """
    offered = products.select(fx.match_key("prd_key").alias("product_number"), F.lit(True).alias("on_offer"))
    sold = sales.select(fx.match_key("sls_prd_key").alias("product_number"), F.lit(False).alias("on_offer"))
    known = offered.unionByName(sold).dropna().groupBy("product_number").agg(F.max("on_offer").alias("on_offer"))
    number = F.col("number").cast("int")
    return assign_surrogate_keys(known, ["product_number"], "number").select("product_number", F.when(F.col("on_offer"), number).otherwise(-number).alias("number"))


def recommend_products(sales: DataFrame, products: DataFrame) -> DataFrame:
    """For every customer, up to ten products they never bought, best first.

    Each product has up to ten companions: the products of ``products`` (cleansed, ``prd_key``) that share the
    most orders with it. A companion of something the customer bought is a candidate, and its
    ``score`` adds up the shared orders over everything bought. Ties go to the smaller product number.

    Sales lines get short numbers for their products first, so that pairs and purchases travel without
    text, and the number itself tells whether a product is on offer. What a customer bought travels
    to that customer once, with the numbers of its companions, and is scored there. A product that a
    large share of the customers bought is dealt over many tasks.
    """
    best = lambda key: Window.partitionBy(key).orderBy(F.desc("score"), "number")
    numbered = numbered_products(sales, products)
    offered = numbered.where("number > 0")
    lines = materialize(lookup_surrogate_keys(sales, [(numbered, fx.match_key("sls_prd_key"), "product_number", "number")]).select("sls_ord_num", "sls_cust_id", "number"))
    one_way = lambda bought, other: F.struct(F.col(bought).alias("bought"), F.col(other).alias("number"))
    both_ways = product_pairs(baskets(lines, F.col("number"))).select(
        F.explode(F.array(one_way("product_a", "product_b"), one_way("product_b", "product_a"))).alias("way"), F.col("orders").alias("score")).select("way.*", "score")
    closest = both_ways.where("number > 0").withColumn("place", F.row_number().over(best("bought"))).where(F.col("place") <= COMPANIONS)
    # A product also names itself, without a score: whoever bought it is not offered it again.
    itself = offered.select(F.col("number").alias("bought"), "number", F.lit(None).cast("bigint").alias("score"))
    companions = closest.select("bought", "number", "score").unionByName(itself).groupBy("bought").agg(
        F.collect_list(F.struct("number", "score")).alias("c")).select("bought", F.col("c.number").alias("numbers"), F.col("c.score").alias("scores"))

    owned = materialize(lines.select(F.col("sls_cust_id").cast("bigint").alias("customer_id"), F.col("number").alias("product")).dropna().distinct())
    met = lookup_surrogate_keys(owned, [(companions, F.col("product"), "bought", ["numbers", "scores"])]).where(F.col("numbers").isNotNull())
    named = met.select("customer_id", "numbers", "scores").repartition("customer_id").select(
        "customer_id", F.explode(F.arrays_zip("numbers", "scores")).alias("c")).select("customer_id", F.col("c.numbers").alias("number"), F.col("c.scores").alias("score"))
    scores = named.groupBy("customer_id", "number").agg(F.sum("score").alias("score"), F.count_if(F.col("score").isNull()).alias("bought")).where("bought = 0")
    top = scores.withColumn("position", F.row_number().over(best("customer_id"))).where(F.col("position") <= RECOMMENDED)
    return top.join(offered, "number").select("customer_id", "position", "product_number", "score")


def customer_rfm_scores(star: Star, as_of: dt.datetime) -> DataFrame:
    """Score buying customers from 1 to 5 on recency, frequency and spending.

    A score is 1 plus the number of fifths of all buyers that are strictly worse, so equal values always
    share a score. The number of worse buyers is exact and found without sorting all of
    them in one task (see :func:`layercake.operators.ranking.rank_desc`).
    """
    buyers = star.fact_sales.where(F.col("customer_key").isNotNull()).groupBy("customer_key").agg(
        F.date_diff(fx.as_of_date(as_of), F.max("order_date")).alias("recency_days"),
        F.count_distinct("order_number").alias("orders"),
        F.coalesce(F.sum("sales_amount"), F.lit(0)).cast("bigint").alias("total_sales"))
    # The fact is aggregated once; the three rankings read one row for each buyer.
    scored = materialize(buyers.select(
        "*", F.coalesce("recency_days", F.lit(2**31 - 1)).alias("_waiting"), (-F.col("orders")).alias("_fewer"), (-F.col("total_sales")).alias("_less")))
    count = scored.count()
    for name, worse in (("recency_score", "_waiting"), ("frequency_score", "_fewer"), ("monetary_score", "_less")):
        scored = _share_of_worse(scored, worse, count, name)
    ids = star.dim_customers.select("customer_key", "customer_id")
    return scored.join(ids, "customer_key").select(
        "customer_key", "customer_id", "recency_days", "orders", "total_sales", "recency_score", "frequency_score", "monetary_score")


def _share_of_worse(df: DataFrame, worse: str, count: int, name: str) -> DataFrame:
    """Add ``name``: 1 plus the fifths of ``count`` rows whose ``worse`` is greater."""
    beaten: Column = F.col("_rank").cast("bigint") - 1
    return rank_desc(df, worse, name="_rank").withColumn(name, (1 + F.floor(beaten * SCORES / F.lit(count))).cast("int")).drop("_rank")


# Expected-result SQL (DuckDB dialect) over the bronze tables as views, for a load time of
# 2025-01-01 00:00:00.
PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH lines AS (
  SELECT DISTINCT sls_ord_num AS o, upper(rtrim(sls_prd_key, ' ')) AS p
  FROM crm_sales_details WHERE sls_ord_num IS NOT NULL AND sls_prd_key IS NOT NULL
), alone AS (SELECT p, count(*)::BIGINT AS n FROM lines GROUP BY p)
SELECT x.p AS product_a, y.p AS product_b, count(*)::BIGINT AS orders, a.n AS orders_a, b.n AS orders_b,
       count(*)::DOUBLE * (SELECT count(DISTINCT o) FROM lines) / (a.n::DOUBLE * b.n) AS lift
FROM lines x JOIN lines y ON x.o = y.o AND x.p < y.p JOIN alone a ON a.p = x.p JOIN alone b ON b.p = y.p
GROUP BY x.p, y.p, a.n, b.n
"""

RECOMMEND_PRODUCTS_SQL = f"""
WITH lines AS (
  SELECT DISTINCT sls_ord_num AS o, upper(rtrim(sls_prd_key, ' ')) AS p
  FROM crm_sales_details WHERE sls_ord_num IS NOT NULL AND sls_prd_key IS NOT NULL
), shared AS (
  SELECT x.p AS bought, y.p AS product_number, count(*) AS n
  FROM lines x JOIN lines y ON x.o = y.o AND x.p <> y.p
  WHERE y.p IN (SELECT upper(rtrim(prd_key, ' ')) FROM ({SILVER_PRODUCTS_SQL}) WHERE prd_key IS NOT NULL)
  GROUP BY x.p, y.p
), companions AS (
  SELECT * FROM shared QUALIFY row_number() OVER (PARTITION BY bought ORDER BY n DESC, product_number) <= 10
), owned AS (
  SELECT DISTINCT sls_cust_id AS customer_id, upper(rtrim(sls_prd_key, ' ')) AS p
  FROM crm_sales_details WHERE sls_cust_id IS NOT NULL AND sls_prd_key IS NOT NULL
), scores AS (
  SELECT customer_id, product_number, sum(n)::BIGINT AS score
  FROM owned JOIN companions ON bought = p GROUP BY customer_id, product_number
)
SELECT customer_id, (row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, product_number))::INTEGER AS position, product_number, score
FROM scores s WHERE NOT EXISTS (SELECT 1 FROM owned b WHERE b.customer_id = s.customer_id AND b.p = s.product_number)
QUALIFY position <= 10
"""

CUSTOMER_RFM_SCORES_SQL = f"""
WITH {STAR_CTES_SQL},
buyers AS (
  SELECT customer_key, date_diff('day', max(order_date), DATE '2025-01-01')::INTEGER AS recency_days,
         count(DISTINCT order_number)::BIGINT AS orders, coalesce(sum(sales_amount), 0)::BIGINT AS total_sales
  FROM fact_sales WHERE customer_key IS NOT NULL GROUP BY customer_key
), ranked AS (
  SELECT *, count(*) OVER () AS n,
         rank() OVER (ORDER BY recency_days DESC NULLS FIRST) - 1 AS r,
         rank() OVER (ORDER BY orders) - 1 AS f,
         rank() OVER (ORDER BY total_sales) - 1 AS m
  FROM buyers
)
SELECT b.customer_key, d.customer_id, b.recency_days, b.orders, b.total_sales,
       (1 + 5 * r // n)::INTEGER AS recency_score, (1 + 5 * f // n)::INTEGER AS frequency_score,
       (1 + 5 * m // n)::INTEGER AS monetary_score
FROM ranked b JOIN dim_customers d ON d.customer_key = b.customer_key
"""
