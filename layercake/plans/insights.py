"""Cross-layer reviews: code values left after cleansing, product history per order line,
amounts from layer to layer, and customers by age."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layercake import functions as fx
from layercake.plans.checks import OLDEST_BIRTHDATE
from layercake.plans.gold import STAR_CTES_SQL, Star
from layercake.plans.silver import SILVER_CTES_SQL

#: Labels that cleansing may leave in a code column; countries have no fixed list.
ALLOWED_LABELS = {
    ("crm_cust_info", "cst_marital_status"): ["Married", "Single", "n/a"],
    ("crm_cust_info", "cst_gndr"): ["Male", "Female", "n/a"],
    ("crm_prd_info", "prd_line"): ["Mountain", "Road", "Other Sales", "Touring", "n/a"],
    ("erp_cust_az12", "gen"): ["Male", "Female", "n/a"],
    ("erp_loc_a101", "cntry"): None,
}


def silver_code_domains(silver: dict[str, DataFrame]) -> DataFrame:
    """Every value of the cleansed code columns with its rows, and whether it is an allowed label."""
    def domain(table: str, column: str, labels: list[str] | None) -> DataFrame:
        allowed = F.lit(None).cast("boolean") if labels is None else F.coalesce(F.col("value").isin(labels), F.lit(False))
        counted = silver[table].groupBy(F.col(column).alias("value")).agg(F.count("*").alias("row_count"))
        return counted.select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "value", "row_count", allowed.alias("allowed"))

    return reduce(DataFrame.unionByName, (domain(*where, labels) for where, labels in ALLOWED_LABELS.items()))


def product_versions_as_of(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Every order line beside each product version that was valid on its order date.

    A number under two categories gives the line once for each; a line without a valid version
    appears once with NULL version columns. The range of dates is part of the join condition, so only
    valid versions leave the join.
    """
    valid = (
        (fx.match_key("sls_prd_key") == fx.match_key("prd_key")) & (F.col("prd_start_dt") <= F.col("sls_order_dt"))
        & (F.col("prd_end_dt").isNull() | (F.col("sls_order_dt") <= F.col("prd_end_dt")))
    )
    return sales.drop("dwh_create_date").join(products.drop("dwh_create_date"), valid, "left").select(
        F.col("sls_ord_num").alias("order_number"), F.col("sls_prd_key").alias("product_number"),
        F.col("sls_cust_id").alias("customer_id"), F.col("sls_order_dt").alias("order_date"),
        F.col("sls_sales").alias("sales_amount"), F.col("sls_quantity").alias("quantity"), F.col("sls_price").alias("price"),
        F.col("prd_id").alias("product_id"), F.col("cat_id").alias("category_id"), F.col("prd_nm").alias("product_name"),
        F.col("prd_cost").alias("cost"), F.col("prd_line").alias("product_line"),
        F.col("prd_start_dt").alias("start_date"), F.col("prd_end_dt").alias("end_date"),
    )


def reconcile_sales_layers(bronze_sales: DataFrame, silver_sales: DataFrame, fact_sales: DataFrame) -> DataFrame:
    """Lines and amounts per order month in bronze, silver and gold, so that lost or doubled lines show.

    Each layer is aggregated by itself; only its months meet the other layers'.
    """
    layers = {
        "bronze": (bronze_sales, fx.parse_int_date("sls_order_dt"), "sls_sales"),
        "silver": (silver_sales, F.col("sls_order_dt"), "sls_sales"),
        "gold": (fact_sales, F.col("order_date"), "sales_amount"),
    }
    monthly = [
        df.groupBy(fx.month_start(day).alias("order_month")).agg(
            F.count("*").alias(f"{name}_lines"), F.sum(F.col(amount).cast("bigint")).alias(f"{name}_amount"))
        for name, (df, day, amount) in layers.items()
    ]
    together = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), monthly)
    sums = [f"{name}_{what}" for what in ("lines", "amount") for name in layers]
    return together.groupBy("order_month").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in sums])


def customer_age_bands(star: Star, as_of: dt.datetime) -> DataFrame:
    """Customers, orders and sales by the customers' ten-year age band at the load time.

    Birth dates that are missing or implausible (before 1924 or in the future) form the NULL band.
    """
    born, today = F.col("birthdate"), fx.as_of_date(as_of)
    day_of_year = lambda d: F.month(d) * 100 + F.day(d)
    age = F.year(today) - F.year(born) - F.when(day_of_year(born) > day_of_year(today), 1).otherwise(0)
    band = F.when(born.between(F.lit(OLDEST_BIRTHDATE), today), F.floor(age / 10) * 10).cast("int")
    people = star.dim_customers.groupBy(band.alias("age_from")).agg(F.count_distinct("customer_id").alias("customers"))
    sales = star.lines(["birthdate"]).groupBy(band.alias("age_from")).agg(
        F.count_distinct("order_number").alias("orders"), F.sum(F.col("sales_amount").cast("bigint")).alias("total_sales"))
    return people.unionByName(sales, allowMissingColumns=True).groupBy("age_from").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("customers", "orders", "total_sales")])


# Expected-result SQL (DuckDB dialect) over the bronze tables as views, for a load time of
# 2025-01-01 00:00:00.
SILVER_CODE_DOMAINS_SQL = f"""
WITH {SILVER_CTES_SQL}, codes AS (
  SELECT 'crm_cust_info' AS table_name, 'cst_marital_status' AS column_name, cst_marital_status AS value FROM silver_customers
  UNION ALL SELECT 'crm_cust_info', 'cst_gndr', cst_gndr FROM silver_customers
  UNION ALL SELECT 'crm_prd_info', 'prd_line', prd_line FROM silver_products
  UNION ALL SELECT 'erp_cust_az12', 'gen', gen FROM silver_demographics
  UNION ALL SELECT 'erp_loc_a101', 'cntry', cntry FROM silver_locations
)
SELECT table_name, column_name, value, count(*)::BIGINT AS row_count,
       CASE column_name
         WHEN 'cst_marital_status' THEN coalesce(value IN ('Married', 'Single', 'n/a'), false)
         WHEN 'prd_line' THEN coalesce(value IN ('Mountain', 'Road', 'Other Sales', 'Touring', 'n/a'), false)
         WHEN 'cntry' THEN NULL
         ELSE coalesce(value IN ('Male', 'Female', 'n/a'), false) END AS allowed
FROM codes GROUP BY table_name, column_name, value
"""

PRODUCT_VERSIONS_AS_OF_SQL = f"""
WITH {SILVER_CTES_SQL}
SELECT sls_ord_num AS order_number, sls_prd_key AS product_number, sls_cust_id AS customer_id, sls_order_dt AS order_date,
       sls_sales AS sales_amount, sls_quantity AS quantity, sls_price AS price, prd_id AS product_id, cat_id AS category_id,
       prd_nm AS product_name, prd_cost AS cost, prd_line AS product_line, prd_start_dt AS start_date, prd_end_dt AS end_date
FROM silver_sales LEFT JOIN silver_products
  ON upper(rtrim(prd_key, ' ')) = upper(rtrim(sls_prd_key, ' '))
 AND sls_order_dt >= prd_start_dt AND sls_order_dt <= coalesce(prd_end_dt, sls_order_dt)
"""

RECONCILE_SALES_LAYERS_SQL = f"""
WITH {STAR_CTES_SQL}, bronze AS (
  SELECT s.sls_order_dt AS day, b.sls_sales AS amount FROM crm_sales_details b POSITIONAL JOIN silver_sales s
), months AS (
  SELECT date_trunc('month', day)::DATE AS order_month, 1 AS b, 0 AS s, 0 AS g, amount AS ba, NULL AS sa, NULL AS ga FROM bronze
  UNION ALL SELECT date_trunc('month', sls_order_dt)::DATE, 0, 1, 0, NULL, sls_sales, NULL FROM silver_sales
  UNION ALL SELECT date_trunc('month', order_date)::DATE, 0, 0, 1, NULL, NULL, sales_amount FROM fact_sales
)
SELECT order_month, sum(b)::BIGINT AS bronze_lines, sum(s)::BIGINT AS silver_lines, sum(g)::BIGINT AS gold_lines,
       coalesce(sum(ba), 0)::BIGINT AS bronze_amount, coalesce(sum(sa), 0)::BIGINT AS silver_amount,
       coalesce(sum(ga), 0)::BIGINT AS gold_amount
FROM months GROUP BY order_month
"""

CUSTOMER_AGE_BANDS_SQL = f"""
WITH {STAR_CTES_SQL}, aged AS (
  SELECT customer_key, customer_id, CASE WHEN birthdate BETWEEN DATE '1924-01-01' AND DATE '2025-01-01'
         THEN date_sub('year', birthdate, DATE '2025-01-01') // 10 * 10 END::INTEGER AS age_from FROM dim_customers
), rows AS (
  SELECT age_from, customer_id, NULL AS order_number, NULL AS sales_amount FROM aged
  UNION ALL SELECT age_from, NULL, order_number, sales_amount FROM fact_sales LEFT JOIN aged USING (customer_key)
)
SELECT age_from, count(DISTINCT customer_id)::BIGINT AS customers, count(DISTINCT order_number)::BIGINT AS orders,
       coalesce(sum(sales_amount), 0)::BIGINT AS total_sales
FROM rows GROUP BY age_from
"""
