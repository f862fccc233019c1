"""Analytical queries over the published star.

Each takes a :class:`~layercake.plans.gold.Star` and returns a DataFrame. Fact rows reach
their dimensions by surrogate key; a NULL or unmatched key gives NULL attributes, and sums
ignore NULLs and are 0 when nothing remains. Aggregations run partial-then-final, so a
dominant customer or product collapses to one row per map task before any shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from layercake import functions as fx
from layercake.operators.ranking import rank_desc, top_k_with_ties
from layercake.plans.gold import STAR_CTES_SQL, Star
from layercake.session import materialize


def _sum0(c: str) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")


def _orders() -> Column:
    return F.count_distinct("order_number").cast("bigint")


def sales_by_country_category(star: Star) -> DataFrame:
    """Sales, units, lines and orders by customer country and product category."""
    return star.lines(["country"], ["category"]).groupBy("country", "category").agg(
        _sum0("sales_amount").alias("total_sales"),
        _sum0("quantity").alias("quantity"),
        F.count(F.lit(1)).alias("order_lines"),
        _orders().alias("orders"),
    )


def monthly_sales_trend(star: Star) -> DataFrame:
    """Sales, units, active customers and orders per calendar month of order date."""
    dated = star.fact_sales.where(F.col("order_date").isNotNull())
    return dated.groupBy(fx.month_start("order_date").alias("order_month")).agg(
        _sum0("sales_amount").alias("total_sales"),
        _sum0("quantity").alias("quantity"),
        F.count_distinct("customer_key").cast("bigint").alias("customers"),
        _orders().alias("orders"),
    )


def cumulative_monthly_sales(star: Star) -> DataFrame:
    """Each month's sales beside the running total since the first month.

    The running total is a window over the monthly aggregate: one row per month present,
    a size bounded by the calendar, never by the number of sales.
    """
    monthly = star.fact_sales.where(F.col("order_date").isNotNull()).groupBy(
        fx.month_start("order_date").alias("order_month")
    ).agg(_sum0("sales_amount").alias("total_sales"))
    running = Window.orderBy("order_month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.select("order_month", "total_sales", F.sum("total_sales").over(running).cast("bigint").alias("running_sales"))


def top_customers_by_revenue(star: Star, k: int = 10) -> DataFrame:
    """Customers ranked by total sales; every customer with rank <= k (ties kept)."""
    dims = star.dim_customers.select("customer_key", "customer_id", "first_name", "last_name", "country")
    totals = star.fact_sales.where(F.col("customer_key").isNotNull()).groupBy("customer_key").agg(
        _sum0("sales_amount").alias("total_sales")
    ).join(dims.select("customer_key"), "customer_key", "left_semi")
    # Read twice (threshold, then rows above it): aggregate the fact once, keep one row per customer.
    top = top_k_with_ties(materialize(totals), "total_sales", k, "rank")
    return top.join(dims, "customer_key").select(
        "customer_key", "customer_id", "first_name", "last_name", "country", "total_sales", "rank"
    )


def product_performance(star: Star) -> DataFrame:
    """Per product sold: sales, units, orders and its sales rank within its category."""
    dims = star.dim_products.select("product_key", "product_number", "category")
    totals = star.fact_sales.where(F.col("product_key").isNotNull()).groupBy("product_key").agg(
        _sum0("sales_amount").alias("total_sales"),
        _sum0("quantity").alias("quantity"),
        _orders().alias("orders"),
    )
    per_product = totals.join(dims, "product_key").select(
        "product_key", "product_number", "category", "total_sales", "quantity", "orders"
    )
    # The ranking reads its input in several branches: aggregate the fact once, keep one row
    # per product.
    return rank_desc(materialize(per_product), "total_sales", ["category"], "category_rank")


def customer_order_summary(star: Star, as_of: dt.datetime) -> DataFrame:
    """Per buying customer: first and last order, orders, sales, units, lifespan, recency."""
    per_customer = star.fact_sales.where(F.col("customer_key").isNotNull()).groupBy("customer_key").agg(
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"),
        _orders().alias("orders"),
        _sum0("sales_amount").alias("total_sales"),
        _sum0("quantity").alias("quantity"),
    )
    first, last = F.col("first_order"), F.col("last_order")
    lifespan = (F.year(last) - F.year(first)) * 12 + (F.month(last) - F.month(first))
    return per_customer.select(
        "customer_key", "first_order", "last_order", "orders", "total_sales", "quantity",
        lifespan.cast("int").alias("lifespan_months"),
        F.datediff(fx.as_of_date(as_of), last).cast("int").alias("recency_days"),
    )


def category_share_of_sales(star: Star) -> DataFrame:
    """Each category's sales and its share of all sales (NULL share when the total is 0)."""
    per_category = star.lines(product=["category"]).groupBy("category").agg(_sum0("sales_amount").alias("total_sales"))
    # The grand total is the sum of the per-category totals; the window spans one row per
    # category, a size bounded by the category lookup.
    grand = F.sum("total_sales").over(Window.partitionBy())
    return per_category.select(
        "category", "total_sales",
        (F.col("total_sales") / F.nullif(grand, F.lit(0))).cast("double").alias("share"),
    )


def yearly_product_growth(star: Star) -> DataFrame:
    """Each product's yearly sales beside the same product's sales in the year before."""
    yearly = star.fact_sales.where(
        F.col("product_key").isNotNull() & F.col("order_date").isNotNull()
    ).groupBy("product_key", F.year("order_date").alias("order_year")).agg(
        _sum0("sales_amount").alias("total_sales")
    )
    # A window per product holds one row per year it sold in.
    w = Window.partitionBy("product_key").orderBy("order_year")
    prev_year, prev_sales = F.lag("order_year").over(w), F.lag("total_sales").over(w)
    previous = F.when(prev_year == F.col("order_year") - 1, prev_sales)
    out = yearly.select("product_key", "order_year", "total_sales", previous.cast("bigint").alias("previous_sales"))
    return out.withColumn("change", (F.col("total_sales") - F.col("previous_sales")).cast("bigint"))


def sales_by_product_line_year(star: Star) -> DataFrame:
    """Sales, units and lines by product line and order year (orphans as a NULL line)."""
    dated = star.lines(product=["product_line"]).where(F.col("order_date").isNotNull())
    return dated.groupBy("product_line", F.year("order_date").cast("int").alias("order_year")).agg(
        _sum0("sales_amount").alias("total_sales"),
        _sum0("quantity").alias("quantity"),
        F.count(F.lit(1)).alias("order_lines"),
    )


def shipping_lead_times(star: Star) -> DataFrame:
    """Days from order to shipment per order month, and lines shipped before ordering."""
    shipped = star.fact_sales.where(F.col("order_date").isNotNull() & F.col("shipping_date").isNotNull())
    days = F.datediff("shipping_date", "order_date")
    return shipped.groupBy(fx.month_start("order_date").alias("order_month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.avg(days).cast("double").alias("avg_ship_days"),
        F.max(days).cast("int").alias("max_ship_days"),
        F.count_if(days < 0).alias("shipped_before_order"),
    )


def customers_without_orders(star: Star) -> DataFrame:
    """Dimension customers whose key occurs on no fact row."""
    # Fact keys are deduplicated map-side first: a dominant customer costs one row per task.
    buyers = star.fact_sales.select("customer_key").where(F.col("customer_key").isNotNull()).distinct()
    return star.dim_customers.join(buyers, "customer_key", "left_anti").select(
        "customer_key", "customer_id", "customer_number"
    )


def customers_by_country_gender(dim_customers: DataFrame) -> DataFrame:
    """Dimension rows and distinct customer ids by country and resolved gender."""
    return dim_customers.groupBy("country", "gender").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_distinct("customer_id").cast("bigint").alias("distinct_customers"),
    )


def approx_order_value_quantiles(star: Star, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th-percentile order value per customer country (approximate).

    Orders are first totalled per (order, country), then each country's values go through
    Spark's mergeable quantile sketch; with ``accuracy`` 10,000 the rank error is at most
    0.01% of the country's orders.
    """
    rows = star.lines(["country"]).where(F.col("order_number").isNotNull())
    orders = rows.groupBy("order_number", "country").agg(_sum0("sales_amount").alias("value"))
    q = F.percentile_approx(F.col("value").cast("double"), [0.5, 0.9], accuracy)
    return orders.groupBy("country").agg(F.count(F.lit(1)).alias("orders"), q.alias("_q")).select(
        "country", "orders",
        F.col("_q")[0].cast("double").alias("median_value"),
        F.col("_q")[1].cast("double").alias("p90_value"),
    )


def orphan_facts(star: Star) -> DataFrame:
    """Fact rows whose customer or product key is NULL or absent from its dimension."""
    cust = star.dim_customers.select("customer_key", F.lit(True).alias("_has_customer"))
    prod = star.dim_products.select("product_key", F.lit(True).alias("_has_product"))
    joined = star.fact_sales.join(cust, "customer_key", "left").join(prod, "product_key", "left")
    missing_c = F.col("_has_customer").isNull()
    missing_p = F.col("_has_product").isNull()
    return joined.where(missing_c | missing_p).select(
        "order_number", "product_key", "customer_key",
        missing_c.alias("missing_customer"), missing_p.alias("missing_product"),
    )


def versions_as_of(pairs: DataFrame, versions: DataFrame) -> DataFrame:
    """The product version valid on each (category_id, product_number, order_date).

    Versions are matched by category and product number together (trailing spaces removed, case
    ignored), so a number under two categories keeps two histories. A version is valid from its
    start date through its end date, or open-ended when the end is NULL. When several qualify, the
    latest start wins, then the highest id, then the highest cost. The join runs on distinct
    products and days, and each keeps one version, so nothing fans out.
    """
    asked = ["category_id", "product_number", "order_date"]
    v = versions.select(
        fx.match_key("cat_id").alias("_cat"), fx.match_key("prd_key").alias("_pn"), "prd_id", "prd_cost", "prd_start_dt", "prd_end_dt"
    )
    p = pairs.select(fx.match_key("category_id").alias("_cat"), fx.match_key("product_number").alias("_pn"), *asked).distinct()
    matched = p.join(v, ["_cat", "_pn"]).where(
        (F.col("prd_start_dt") <= F.col("order_date"))
        & (F.col("prd_end_dt").isNull() | (F.col("order_date") <= F.col("prd_end_dt")))
    )
    # A window per product and day spans the few versions of one product.
    w = Window.partitionBy(*asked).orderBy(
        F.desc_nulls_last("prd_start_dt"), F.desc_nulls_last("prd_id"), F.desc_nulls_last("prd_cost")
    )
    return matched.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").select(
        *asked, F.col("prd_id").alias("version_id"), F.col("prd_cost").alias("unit_cost")
    )


def gross_margin_by_category_year(star: Star, product_versions: DataFrame) -> DataFrame:
    """Revenue, cost of goods and gross margin by product category and order year.

    Each line is costed at the unit cost of the product version valid on its order date
    (``versions_as_of``); lines without such a version count as uncosted and add no cost.
    Lines with a NULL order date are left out.
    """
    lines = star.lines(product=["category_id", "product_number", "category"]).where(F.col("order_date").isNotNull())
    costs = versions_as_of(lines.where(F.col("product_number").isNotNull()), product_versions)
    costed = lines.join(costs, ["category_id", "product_number", "order_date"], "left")
    line_cost = F.col("quantity").cast("bigint") * F.col("unit_cost")
    return costed.groupBy("category", F.year("order_date").alias("order_year")).agg(
        _sum0("sales_amount").alias("revenue"),
        F.coalesce(F.sum(line_cost), F.lit(0)).cast("bigint").alias("cost_of_goods"),
        F.count_if(F.col("unit_cost").isNull()).alias("uncosted_lines"),
    ).select(
        "category", "order_year", "revenue", "cost_of_goods",
        (F.col("revenue") - F.col("cost_of_goods")).alias("gross_margin"), "uncosted_lines",
    )


def repeat_purchase_rate(star: Star, within_days: int = 90) -> DataFrame:
    """Per month of customers' first order: how many customers ordered again, on a later day,
    within ``within_days`` days of their first order date.

    Works on distinct (customer, order date) pairs, so a customer contributes at most one row
    per calendar day however many lines it orders; the window per customer spans those days.
    Fact rows with a NULL customer key or order date are left out.
    """
    days = star.fact_sales.where(F.col("customer_key").isNotNull() & F.col("order_date").isNotNull()).select(
        "customer_key", "order_date"
    ).distinct()
    w = Window.partitionBy("customer_key").orderBy("order_date")
    firsts = days.withColumn("_n", F.row_number().over(w)).where("_n <= 2").groupBy("customer_key").agg(
        F.min("order_date").alias("first_order"),
        F.max(F.when(F.col("_n") == 2, F.col("order_date"))).alias("second_order"),
    )
    repeat = F.col("second_order").isNotNull() & (F.datediff("second_order", "first_order") <= within_days)
    return firsts.groupBy(fx.month_start("first_order").alias("first_order_month")).agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(repeat).alias("repeat_customers"),
    ).withColumn("repeat_rate", (F.col("repeat_customers") / F.col("customers")).cast("double"))


# Expected-result SQL (DuckDB dialect) over the bronze tables as views; the star is built by the
# common table expressions of ``STAR_CTES_SQL``.
def _star_sql(body: str) -> str:
    return f"WITH {STAR_CTES_SQL} {body}"


SALES_BY_COUNTRY_CATEGORY_SQL = _star_sql("""
SELECT country, category, coalesce(sum(sales_amount), 0)::BIGINT AS total_sales,
       coalesce(sum(quantity), 0)::BIGINT AS quantity, count(*)::BIGINT AS order_lines,
       count(DISTINCT order_number)::BIGINT AS orders
FROM star GROUP BY country, category
""")

MONTHLY_SALES_TREND_SQL = _star_sql("""
SELECT date_trunc('month', order_date)::DATE AS order_month,
       coalesce(sum(sales_amount), 0)::BIGINT AS total_sales, coalesce(sum(quantity), 0)::BIGINT AS quantity,
       count(DISTINCT customer_key)::BIGINT AS customers, count(DISTINCT order_number)::BIGINT AS orders
FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1
""")

CUMULATIVE_MONTHLY_SALES_SQL = _star_sql("""
SELECT order_month, total_sales,
       (sum(total_sales) OVER (ORDER BY order_month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::BIGINT
         AS running_sales
FROM (SELECT date_trunc('month', order_date)::DATE AS order_month,
             coalesce(sum(sales_amount), 0)::BIGINT AS total_sales
      FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1)
""")

TOP_CUSTOMERS_BY_REVENUE_SQL = _star_sql("""
SELECT customer_key, customer_id, first_name, last_name, country, total_sales, rank::INTEGER AS rank
FROM (
  SELECT t.customer_key, c.customer_id, c.first_name, c.last_name, c.country, t.total_sales,
         rank() OVER (ORDER BY t.total_sales DESC) AS rank
  FROM (SELECT customer_key, coalesce(sum(sales_amount), 0)::BIGINT AS total_sales
        FROM fact_sales WHERE customer_key IS NOT NULL GROUP BY customer_key) t
  JOIN dim_customers c ON c.customer_key = t.customer_key
) WHERE rank <= 10
""")

PRODUCT_PERFORMANCE_SQL = _star_sql("""
SELECT t.product_key, p.product_number, p.category, t.total_sales, t.quantity, t.orders,
       (rank() OVER (PARTITION BY p.category ORDER BY t.total_sales DESC))::INTEGER AS category_rank
FROM (SELECT product_key, coalesce(sum(sales_amount), 0)::BIGINT AS total_sales,
             coalesce(sum(quantity), 0)::BIGINT AS quantity, count(DISTINCT order_number)::BIGINT AS orders
      FROM fact_sales WHERE product_key IS NOT NULL GROUP BY product_key) t
JOIN dim_products p ON p.product_key = t.product_key
""")

CUSTOMER_ORDER_SUMMARY_SQL = _star_sql("""
SELECT customer_key, first_order, last_order, orders, total_sales, quantity,
       (12 * (year(last_order) - year(first_order)) + (month(last_order) - month(first_order)))::INTEGER
         AS lifespan_months,
       (DATE '2025-01-01' - last_order)::INTEGER AS recency_days
FROM (SELECT customer_key, min(order_date) AS first_order, max(order_date) AS last_order,
             count(DISTINCT order_number)::BIGINT AS orders,
             coalesce(sum(sales_amount), 0)::BIGINT AS total_sales, coalesce(sum(quantity), 0)::BIGINT AS quantity
      FROM fact_sales WHERE customer_key IS NOT NULL GROUP BY customer_key)
""")

CATEGORY_SHARE_OF_SALES_SQL = _star_sql("""
SELECT category, total_sales,
       (total_sales / nullif(sum(total_sales) OVER (), 0))::DOUBLE AS share
FROM (SELECT category, coalesce(sum(sales_amount), 0)::BIGINT AS total_sales FROM star GROUP BY category)
""")

YEARLY_PRODUCT_GROWTH_SQL = _star_sql("""
SELECT y.product_key, y.order_year, y.total_sales, p.total_sales AS previous_sales,
       y.total_sales - p.total_sales AS change
FROM (SELECT product_key, year(order_date)::INTEGER AS order_year, coalesce(sum(sales_amount), 0)::BIGINT AS total_sales
      FROM fact_sales WHERE product_key IS NOT NULL AND order_date IS NOT NULL GROUP BY 1, 2) y
LEFT JOIN (SELECT product_key, year(order_date)::INTEGER AS order_year,
                  coalesce(sum(sales_amount), 0)::BIGINT AS total_sales
           FROM fact_sales WHERE product_key IS NOT NULL AND order_date IS NOT NULL GROUP BY 1, 2) p
  ON p.product_key = y.product_key AND p.order_year = y.order_year - 1
""")

SALES_BY_PRODUCT_LINE_YEAR_SQL = _star_sql("""
SELECT product_line, year(order_date)::INTEGER AS order_year,
       coalesce(sum(sales_amount), 0)::BIGINT AS total_sales, coalesce(sum(quantity), 0)::BIGINT AS quantity,
       count(*)::BIGINT AS order_lines
FROM star WHERE order_date IS NOT NULL GROUP BY 1, 2
""")

SHIPPING_LEAD_TIMES_SQL = _star_sql("""
SELECT date_trunc('month', order_date)::DATE AS order_month, count(*)::BIGINT AS lines,
       avg(shipping_date - order_date)::DOUBLE AS avg_ship_days,
       max(shipping_date - order_date)::INTEGER AS max_ship_days,
       count(*) FILTER (WHERE shipping_date < order_date)::BIGINT AS shipped_before_order
FROM fact_sales WHERE order_date IS NOT NULL AND shipping_date IS NOT NULL GROUP BY 1
""")

CUSTOMERS_WITHOUT_ORDERS_SQL = _star_sql("""
SELECT customer_key, customer_id, customer_number FROM dim_customers c
WHERE NOT EXISTS (SELECT 1 FROM fact_sales f WHERE f.customer_key = c.customer_key)
""")

CUSTOMERS_BY_COUNTRY_GENDER_SQL = _star_sql("""
SELECT country, gender, count(*)::BIGINT AS customers, count(DISTINCT customer_id)::BIGINT AS distinct_customers
FROM dim_customers GROUP BY country, gender
""")

ORPHAN_FACTS_SQL = _star_sql("""
SELECT f.order_number, f.product_key, f.customer_key,
       c.customer_key IS NULL AS missing_customer, p.product_key IS NULL AS missing_product
FROM fact_sales f
LEFT JOIN dim_customers c ON c.customer_key = f.customer_key
LEFT JOIN dim_products p ON p.product_key = f.product_key
WHERE c.customer_key IS NULL OR p.product_key IS NULL
""")

GROSS_MARGIN_BY_CATEGORY_YEAR_SQL = _star_sql("""
, lines AS (
  SELECT f.*, p.category_id, p.product_number, p.category FROM fact_sales f
  LEFT JOIN dim_products p ON p.product_key = f.product_key WHERE f.order_date IS NOT NULL
), pairs AS (
  SELECT DISTINCT category_id, product_number, order_date FROM lines WHERE product_number IS NOT NULL
), costs AS (
  SELECT category_id, product_number, order_date, prd_cost AS unit_cost FROM (
    SELECT pairs.category_id, pairs.product_number, pairs.order_date, v.prd_cost,
           row_number() OVER (PARTITION BY pairs.category_id, pairs.product_number, pairs.order_date
                              ORDER BY v.prd_start_dt DESC NULLS LAST, v.prd_id DESC NULLS LAST,
                                       v.prd_cost DESC NULLS LAST) AS rn
    FROM pairs JOIN silver_products v ON upper(rtrim(v.prd_key, ' ')) = upper(rtrim(pairs.product_number, ' '))
     AND upper(rtrim(v.cat_id, ' ')) = upper(rtrim(pairs.category_id, ' '))
    WHERE v.prd_start_dt <= pairs.order_date AND (v.prd_end_dt IS NULL OR pairs.order_date <= v.prd_end_dt)
  ) WHERE rn = 1
)
SELECT category, year(l.order_date)::INTEGER AS order_year,
       coalesce(sum(sales_amount), 0)::BIGINT AS revenue,
       coalesce(sum(CAST(quantity AS BIGINT) * unit_cost), 0)::BIGINT AS cost_of_goods,
       (coalesce(sum(sales_amount), 0) - coalesce(sum(CAST(quantity AS BIGINT) * unit_cost), 0))::BIGINT AS gross_margin,
       count(*) FILTER (WHERE unit_cost IS NULL)::BIGINT AS uncosted_lines
FROM lines l LEFT JOIN costs c ON c.category_id = l.category_id AND c.product_number = l.product_number AND c.order_date = l.order_date
GROUP BY category, year(l.order_date)
""")

REPEAT_PURCHASE_RATE_SQL = _star_sql("""
, days AS (
  SELECT DISTINCT customer_key, order_date FROM fact_sales
  WHERE customer_key IS NOT NULL AND order_date IS NOT NULL
), firsts AS (
  SELECT customer_key, min(order_date) AS first_order,
         min(order_date) FILTER (WHERE rn = 2) AS second_order
  FROM (SELECT *, row_number() OVER (PARTITION BY customer_key ORDER BY order_date) AS rn FROM days)
  GROUP BY customer_key
)
SELECT date_trunc('month', first_order)::DATE AS first_order_month, count(*)::BIGINT AS customers,
       count(*) FILTER (WHERE second_order IS NOT NULL AND second_order - first_order <= 90)::BIGINT
         AS repeat_customers,
       (count(*) FILTER (WHERE second_order IS NOT NULL AND second_order - first_order <= 90))::DOUBLE
         / count(*) AS repeat_rate
FROM firsts GROUP BY 1
""")
