"""Gold models: the customer and product dimensions and the sales fact.

Both dimensions are numbered with gapless surrogate keys over a total order, which makes
them eager (see ``assign_surrogate_keys``): build them once per load and reuse them. The
fact is built from those very dimension rows, so its keys always agree with them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layercake import functions as fx
from layercake.operators.dimensional import assign_surrogate_keys, enrich, lookup_surrogate_keys
from layercake.plans.silver import SILVER_CTES_SQL, build_silver

CUSTOMER_COLUMNS = [
    "customer_id", "customer_number", "first_name", "last_name", "country",
    "marital_status", "gender", "birthdate", "create_date",
]
PRODUCT_COLUMNS = [
    "product_id", "product_number", "product_name", "category_id", "category",
    "subcategory", "maintenance", "cost", "product_line", "start_date",
]
FACT_COLUMNS = [
    "order_number", "product_key", "customer_key", "order_date", "shipping_date", "due_date",
    "sales_amount", "quantity", "price",
]

#: Rows above which even the keys of a dimension exceed what Spark broadcasts by default (10 MB).
LARGE_DIMENSION = 200_000


def assemble_customers(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Silver customers left-joined to every demographics and location row of the same key
    (trailing spaces removed, case ignored); one row per combination, before numbering.

    Exposes the CRM and ERP genders (``crm_gender``, ``erp_gender``) beside the resolved one.
    """
    demo = demographics.select(fx.match_key("cid").alias("_demo_key"), "bdate", F.col("gen").alias("erp_gender"))
    loc = locations.select(fx.match_key("cid").alias("_loc_key"), "cntry")
    key = fx.match_key("cst_key")
    joined = enrich(customers, [(demo, key, F.col("_demo_key")), (loc, key, F.col("_loc_key"))])
    return joined.select(
        F.col("cst_id").alias("customer_id"),
        F.col("cst_key").alias("customer_number"),
        F.col("cst_firstname").alias("first_name"),
        F.col("cst_lastname").alias("last_name"),
        F.col("cntry").alias("country"),
        F.col("cst_marital_status").alias("marital_status"),
        fx.prefer_source("cst_gndr", "erp_gender").alias("gender"),
        F.col("bdate").alias("birthdate"),
        F.col("cst_create_date").alias("create_date"),
        F.col("cst_gndr").alias("crm_gender"),
        "erp_gender",
    )


def dim_customers(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Customer dimension with keys 1..N ordered by customer id, then every other column."""
    assembled = assemble_customers(customers, demographics, locations).select(*CUSTOMER_COLUMNS)
    return assign_surrogate_keys(assembled, CUSTOMER_COLUMNS, "customer_key")


def assemble_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Current product versions left-joined to every category row of the same id
    (trailing spaces removed, case ignored), before numbering."""
    current = products.where(F.col("prd_end_dt").isNull())
    cats = categories.select(fx.match_key("id").alias("_cat_key"), "cat", "subcat", "maintenance")
    joined = current.join(cats, fx.match_key("cat_id") == F.col("_cat_key"), "left")
    return joined.select(
        F.col("prd_id").alias("product_id"),
        F.col("prd_key").alias("product_number"),
        F.col("prd_nm").alias("product_name"),
        F.col("cat_id").alias("category_id"),
        F.col("cat").alias("category"),
        F.col("subcat").alias("subcategory"),
        "maintenance",
        F.col("prd_cost").alias("cost"),
        F.col("prd_line").alias("product_line"),
        F.col("prd_start_dt").alias("start_date"),
    )


def dim_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Product dimension with keys 1..N ordered by start date, product number, then the rest."""
    assembled = assemble_products(products, categories)
    order = ["start_date", "product_number"] + [c for c in PRODUCT_COLUMNS if c not in ("start_date", "product_number")]
    keyed = assign_surrogate_keys(assembled, order, "product_key")
    return keyed.select("product_key", *PRODUCT_COLUMNS)


def hashed_if_large(dim: DataFrame) -> DataFrame:
    """A dimension that is too large to broadcast is joined by hash tables of its rows, one per partition.

    So the many fact rows stream past them and are never sorted. Smaller dimensions are left to the planner.
    """
    return dim.hint("shuffle_hash") if dim.count() > LARGE_DIMENSION else dim


def sales_view(sales: DataFrame, customers_dim: DataFrame, products_dim: DataFrame) -> DataFrame:
    """Order lines with the surrogate keys and all attributes of their customer and product.

    A product number on two current dimension rows doubles the line; a miss keeps the line
    with NULLs. Keys that many lines share are dealt over many tasks.
    """
    products = hashed_if_large(products_dim).withColumn("_pn", fx.match_key("product_number"))
    return lookup_surrogate_keys(sales, [
        (products, fx.match_key("sls_prd_key"), "_pn", ["product_key", *PRODUCT_COLUMNS]),
        (hashed_if_large(customers_dim), F.col("sls_cust_id"), "customer_id", ["customer_key", *CUSTOMER_COLUMNS]),
    ]).select(
        F.col("sls_ord_num").alias("order_number"),
        "product_key",
        "customer_key",
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_ship_dt").alias("shipping_date"),
        F.col("sls_due_dt").alias("due_date"),
        F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_price").alias("price"),
        *CUSTOMER_COLUMNS,
        *PRODUCT_COLUMNS,
    )


def fact_sales(sales: DataFrame, customers_dim: DataFrame, products_dim: DataFrame) -> DataFrame:
    """Order-line fact with the dimensions' surrogate keys in place of natural keys."""
    return sales_view(sales, customers_dim, products_dim).select(*FACT_COLUMNS)


@dataclass
class Star:
    """The three gold relations of one load, and the fact with all attributes where it was just built."""

    dim_customers: DataFrame
    dim_products: DataFrame
    fact_sales: DataFrame
    view: DataFrame | None = None

    def lines(self, customer: Sequence[str] = (), product: Sequence[str] = ()) -> DataFrame:
        """Fact rows with attributes of their customer and product; unmatched keys give NULL attributes.

        Lines that were just built have met their dimension rows already. A stored fact is looked up by
        surrogate key, with dominant keys dealt over many tasks.
        """
        if self.view is not None:
            return self.view.select(*FACT_COLUMNS, *customer, *product)
        dims = [(self.dim_customers, "customer_key", customer), (self.dim_products, "product_key", product)]
        return lookup_surrogate_keys(self.fact_sales, [(hashed_if_large(dim), F.col(key), key, columns) for dim, key, columns in dims if columns])

    def full_view(self) -> DataFrame:
        """Fact rows with both dimensions' attributes."""
        return self.lines(CUSTOMER_COLUMNS, PRODUCT_COLUMNS)


def star_of(sales: DataFrame, customers_dim: DataFrame, products_dim: DataFrame) -> Star:
    """The star of cleansed order lines and numbered dimensions."""
    view = sales_view(sales, customers_dim, products_dim)
    return Star(customers_dim, products_dim, view.select(*FACT_COLUMNS), view)


def build_star(silver: dict[str, DataFrame]) -> Star:
    """Dimensions (numbered, evaluated once) and the fact (lazy) from the silver tables."""
    dc = dim_customers(silver["crm_cust_info"], silver["erp_cust_az12"], silver["erp_loc_a101"])
    dp = dim_products(silver["crm_prd_info"], silver["erp_px_cat_g1v2"])
    return star_of(silver["crm_sales_details"], dc, dp)


def build_star_from_bronze(bronze: dict[str, DataFrame], as_of: dt.datetime) -> Star:
    return build_star(build_silver(bronze, as_of))


# Expected-result SQL (DuckDB dialect) for the star, over the bronze tables as views.
STAR_CTES_SQL = SILVER_CTES_SQL + """,
assembled_customers AS (
  SELECT c.cst_id AS customer_id, c.cst_key AS customer_number, c.cst_firstname AS first_name,
         c.cst_lastname AS last_name, l.cntry AS country, c.cst_marital_status AS marital_status,
         coalesce(nullif(c.cst_gndr, 'n/a'), d.gen, 'n/a') AS gender, d.bdate AS birthdate,
         c.cst_create_date AS create_date, c.cst_gndr AS crm_gender, d.gen AS erp_gender
  FROM silver_customers c
  LEFT JOIN silver_demographics d ON upper(rtrim(d.cid, ' ')) = upper(rtrim(c.cst_key, ' '))
  LEFT JOIN silver_locations l ON upper(rtrim(l.cid, ' ')) = upper(rtrim(c.cst_key, ' '))
),
dim_customers AS (
  SELECT CAST(row_number() OVER (ORDER BY customer_id ASC NULLS FIRST, customer_number ASC NULLS FIRST,
             first_name ASC NULLS FIRST, last_name ASC NULLS FIRST, country ASC NULLS FIRST,
             marital_status ASC NULLS FIRST, gender ASC NULLS FIRST, birthdate ASC NULLS FIRST,
             create_date ASC NULLS FIRST) AS BIGINT) AS customer_key,
         customer_id, customer_number, first_name, last_name, country, marital_status, gender,
         birthdate, create_date
  FROM assembled_customers
),
assembled_products AS (
  SELECT p.prd_id AS product_id, p.prd_key AS product_number, p.prd_nm AS product_name,
         p.cat_id AS category_id, g.cat AS category, g.subcat AS subcategory, g.maintenance,
         p.prd_cost AS cost, p.prd_line AS product_line, p.prd_start_dt AS start_date
  FROM silver_products p
  LEFT JOIN silver_categories g ON upper(rtrim(g.id, ' ')) = upper(rtrim(p.cat_id, ' '))
  WHERE p.prd_end_dt IS NULL
),
dim_products AS (
  SELECT CAST(row_number() OVER (ORDER BY start_date ASC NULLS FIRST, product_number ASC NULLS FIRST,
             product_id ASC NULLS FIRST, product_name ASC NULLS FIRST, category_id ASC NULLS FIRST,
             category ASC NULLS FIRST, subcategory ASC NULLS FIRST, maintenance ASC NULLS FIRST,
             cost ASC NULLS FIRST, product_line ASC NULLS FIRST) AS BIGINT) AS product_key,
         product_id, product_number, product_name, category_id, category, subcategory,
         maintenance, cost, product_line, start_date
  FROM assembled_products
),
fact_sales AS (
  SELECT s.sls_ord_num AS order_number, p.product_key, c.customer_key,
         s.sls_order_dt AS order_date, s.sls_ship_dt AS shipping_date, s.sls_due_dt AS due_date,
         s.sls_sales AS sales_amount, s.sls_quantity AS quantity, s.sls_price AS price
  FROM silver_sales s
  LEFT JOIN dim_products p ON upper(rtrim(p.product_number, ' ')) = upper(rtrim(s.sls_prd_key, ' '))
  LEFT JOIN dim_customers c ON c.customer_id = s.sls_cust_id
),
star AS (
  SELECT f.*, c.customer_id, c.customer_number, c.first_name, c.last_name, c.country,
         c.marital_status, c.gender, c.birthdate, c.create_date,
         p.product_number, p.product_name, p.category_id, p.category, p.subcategory,
         p.maintenance, p.cost, p.product_line, p.start_date
  FROM fact_sales f
  LEFT JOIN dim_customers c ON c.customer_key = f.customer_key
  LEFT JOIN dim_products p ON p.product_key = f.product_key
)
"""

DIM_CUSTOMERS_SQL = f"WITH {STAR_CTES_SQL} SELECT * FROM dim_customers"
DIM_PRODUCTS_SQL = f"WITH {STAR_CTES_SQL} SELECT * FROM dim_products"
FACT_SALES_SQL = f"WITH {STAR_CTES_SQL} SELECT * FROM fact_sales"
