"""Repair of sales lines from the other lines of the same order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layercake import functions as fx
from layercake.operators.dimensional import lookup_surrogate_keys
from layercake.plans.silver import SILVER_SALES_SQL


def repair_order_lines(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Cleansed sales lines with missing order dates and unknown customers taken from their order.

    A line takes its order's date or customer only if the lines that have a date, or a customer known
    to ``customers`` (``cst_id``), all agree on it. Dates and known customers never change, so a second
    repair changes nothing. Lines without an order number stay as they are.

    Only order, date and customer travel to find what the lines of an order agree on. Whole lines meet just the
    orders that have something to repair, once. An order or customer that holds a large share of all
    lines is dealt over many tasks.
    """
    known = customers.select(F.col("cst_id").cast("bigint").alias("_id")).dropna().distinct().withColumn("_known", F.lit(True))
    order = F.when(F.trim("sls_ord_num") != "", fx.match_key("sls_ord_num"))
    slim = sales.select(order.alias("_order"), F.col("sls_order_dt").alias("date"), F.col("sls_cust_id").alias("customer")).where(F.col("_order").isNotNull())
    lines = lookup_surrogate_keys(slim, [(known, F.col("customer"), "_id", "_known")])
    agreed = lambda c: F.when(F.min(c) == F.max(c), F.min(c))
    missing = lambda c: F.count(c) < F.count("*")
    orders = lines.groupBy("_order").agg(
        F.struct(agreed(F.col("date")).alias("date"), agreed(F.when(F.col("_known"), F.col("customer"))).alias("customer")).alias("_agreed"),
        missing("date").alias("_undated"), (missing("customer") | (F.min("customer") != F.max("customer"))).alias("_mixed"))
    repairs = orders.where((F.col("_undated") & F.col("_agreed.date").isNotNull()) | (F.col("_mixed") & F.col("_agreed.customer").isNotNull()))
    found = lookup_surrogate_keys(sales, [(repairs, order, "_order", "_agreed")])
    takes_date = F.col("sls_order_dt").isNull() & F.col("_agreed.date").isNotNull()
    # The agreed customer is the only known one of its order, so any other customer there is unknown.
    takes_customer = F.col("_agreed.customer").isNotNull() & ~F.col("sls_cust_id").eqNullSafe(F.col("_agreed.customer"))
    return found.select(
        F.col("sls_ord_num").alias("order_number"), F.col("sls_prd_key").alias("product_number"),
        F.when(takes_customer, F.col("_agreed.customer")).otherwise(F.col("sls_cust_id")).alias("customer_id"),
        F.coalesce("sls_order_dt", "_agreed.date").alias("order_date"),
        F.col("sls_ship_dt").alias("shipping_date"), F.col("sls_due_dt").alias("due_date"),
        F.col("sls_sales").alias("sales_amount"), F.col("sls_quantity").alias("quantity"), F.col("sls_price").alias("price"),
        F.coalesce(takes_date, F.lit(False)).alias("date_repaired"), F.coalesce(takes_customer, F.lit(False)).alias("customer_repaired"))


# Expected-result SQL (DuckDB dialect) over the bronze tables as views.
REPAIR_ORDER_LINES_SQL = f"""
WITH lines AS (
  SELECT *, CASE WHEN trim(sls_ord_num, ' ') <> '' THEN upper(rtrim(sls_ord_num, ' ')) END AS o,
         CASE WHEN sls_cust_id IN (SELECT cst_id FROM crm_cust_info WHERE cst_id IS NOT NULL) THEN sls_cust_id END AS known
  FROM ({SILVER_SALES_SQL})
), orders AS (
  SELECT o, CASE WHEN count(DISTINCT sls_order_dt) = 1 THEN min(sls_order_dt) END AS d,
         CASE WHEN count(DISTINCT known) = 1 THEN min(known) END AS c
  FROM lines WHERE o IS NOT NULL GROUP BY o
)
SELECT sls_ord_num AS order_number, sls_prd_key AS product_number, coalesce(known, c, sls_cust_id) AS customer_id,
       coalesce(sls_order_dt, d) AS order_date, sls_ship_dt AS shipping_date, sls_due_dt AS due_date,
       sls_sales AS sales_amount, sls_quantity AS quantity, sls_price AS price,
       sls_order_dt IS NULL AND d IS NOT NULL AS date_repaired, known IS NULL AND c IS NOT NULL AS customer_repaired
FROM lines LEFT JOIN orders USING (o)
"""
