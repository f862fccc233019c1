"""Silver models: one cleansing job per bronze table.

Customers and products each shuffle once (a window by key); sales, demographics,
locations and categories are pure projections and never shuffle. Every model ends by
stamping the one load time of the run on every row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layercake import functions as fx
from layercake import schemas as S
from layercake.operators.dimensional import derive_validity, latest_per_key

CUSTOMER_TIEBREAK = ["cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr"]
# Versions of one raw key sharing a start date are ordered by id, then by the remaining raw
# columns, so the version that becomes current does not depend on partitioning.
VERSION_TIEBREAK = ["prd_id", "prd_nm", "prd_cost", "prd_line", "prd_end_dt"]


def silver_customer_columns(as_of: dt.datetime) -> list:
    """The cleansing projection of a customer record."""
    return [
        F.col("cst_id").cast("bigint"),
        "cst_key",
        fx.trim_spaces("cst_firstname").alias("cst_firstname"),
        fx.trim_spaces("cst_lastname").alias("cst_lastname"),
        fx.decode_codes("cst_marital_status", S.MARITAL_STATUS_CODES).alias("cst_marital_status"),
        fx.decode_codes("cst_gndr", S.CRM_GENDER_CODES).alias("cst_gndr"),
        "cst_create_date",
        fx.load_stamp(as_of).alias("dwh_create_date"),
    ]


def silver_customers(raw: DataFrame, as_of: dt.datetime) -> DataFrame:
    """One row per non-NULL ``cst_id``: its newest record, names trimmed, codes decoded."""
    newest = latest_per_key(
        raw.where(F.col("cst_id").isNotNull()), ["cst_id"], "cst_create_date", CUSTOMER_TIEBREAK
    )
    return newest.select(*silver_customer_columns(as_of))


def silver_products(raw: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Every product version, end date rebuilt from the next version of the same raw key.

    The validity window runs on the whole raw key *before* it is split, so two category
    prefixes of one product number stay separate histories.
    """
    dated = derive_validity(raw, ["prd_key"], "prd_start_dt", VERSION_TIEBREAK, "_end")
    return dated.select(
        F.col("prd_id").cast("bigint"),
        fx.category_id("prd_key").alias("cat_id"),
        fx.product_number("prd_key").alias("prd_key"),
        "prd_nm",
        F.coalesce(F.col("prd_cost"), F.lit(0)).cast("int").alias("prd_cost"),
        fx.decode_codes("prd_line", S.PRODUCT_LINE_CODES).alias("prd_line"),
        "prd_start_dt",
        F.col("_end").alias("prd_end_dt"),
        fx.load_stamp(as_of).alias("dwh_create_date"),
    )


def silver_sales_columns(as_of: dt.datetime) -> list:
    """The cleansing projection of an order line (also used by the streaming ingest)."""
    amount, price = fx.repaired_measures("sls_sales", "sls_quantity", "sls_price")
    return [
        "sls_ord_num",
        "sls_prd_key",
        F.col("sls_cust_id").cast("bigint").alias("sls_cust_id"),
        fx.parse_int_date("sls_order_dt").alias("sls_order_dt"),
        fx.parse_int_date("sls_ship_dt").alias("sls_ship_dt"),
        fx.parse_int_date("sls_due_dt").alias("sls_due_dt"),
        amount.alias("sls_sales"),
        F.col("sls_quantity").cast("int").alias("sls_quantity"),
        price.alias("sls_price"),
        fx.load_stamp(as_of).alias("dwh_create_date"),
    ]


def silver_sales(raw: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Every order line with parsed dates and repaired amount and price; nothing dropped."""
    return raw.select(*silver_sales_columns(as_of))


def silver_demographics(raw: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Keys aligned with CRM (one leading 'NAS' removed), future birth dates nulled,
    gender standardized. Rows are not deduplicated."""
    return raw.select(
        fx.strip_prefix("cid", "NAS").alias("cid"),
        fx.null_future_dates("bdate", as_of).alias("bdate"),
        fx.decode_codes("gen", S.ERP_GENDER_CODES).alias("gen"),
        fx.load_stamp(as_of).alias("dwh_create_date"),
    )


def silver_locations(raw: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Keys without hyphens, countries standardized (aliases, blanks, trimmed names)."""
    return raw.select(
        fx.remove_chars("cid", "-").alias("cid"),
        fx.standardize_values("cntry", S.COUNTRY_ALIASES).alias("cntry"),
        fx.load_stamp(as_of).alias("dwh_create_date"),
    )


def silver_categories(raw: DataFrame, as_of: dt.datetime) -> DataFrame:
    """The category lookup copied unchanged, stamped with the load time."""
    return raw.select("id", "cat", "subcat", "maintenance", fx.load_stamp(as_of).alias("dwh_create_date"))


# Bronze table name -> its silver model, in load order.
MODELS = {
    "crm_cust_info": silver_customers,
    "crm_prd_info": silver_products,
    "crm_sales_details": silver_sales,
    "erp_cust_az12": silver_demographics,
    "erp_loc_a101": silver_locations,
    "erp_px_cat_g1v2": silver_categories,
}


def build_silver(bronze: dict[str, DataFrame], as_of: dt.datetime) -> dict[str, DataFrame]:
    """All six silver tables from the six bronze tables (lazy plans)."""
    return {name: model(bronze[name], as_of) for name, model in MODELS.items()}


# Expected-result SQL (DuckDB dialect) stating what each silver model returns, over the bronze
# tables as views of the same names, for a load time of 2025-01-01 00:00:00.
SILVER_CUSTOMERS_SQL = """
SELECT cst_id, cst_key,
       trim(cst_firstname, ' ') AS cst_firstname,
       trim(cst_lastname, ' ') AS cst_lastname,
       CASE upper(trim(cst_marital_status, ' ')) WHEN 'M' THEN 'Married' WHEN 'S' THEN 'Single' ELSE 'n/a' END
         AS cst_marital_status,
       CASE upper(trim(cst_gndr, ' ')) WHEN 'M' THEN 'Male' WHEN 'F' THEN 'Female' ELSE 'n/a' END AS cst_gndr,
       cst_create_date,
       TIMESTAMP '2025-01-01 00:00:00' AS dwh_create_date
FROM (
  SELECT *, row_number() OVER (
      PARTITION BY cst_id
      ORDER BY cst_create_date DESC NULLS LAST, cst_key ASC NULLS FIRST, cst_firstname ASC NULLS FIRST,
               cst_lastname ASC NULLS FIRST, cst_marital_status ASC NULLS FIRST, cst_gndr ASC NULLS FIRST) AS rn
  FROM crm_cust_info WHERE cst_id IS NOT NULL
) WHERE rn = 1
"""

SILVER_PRODUCTS_SQL = """
SELECT prd_id,
       replace(substring(prd_key, 1, 5), '-', '_') AS cat_id,
       substring(prd_key, 7) AS prd_key,
       prd_nm,
       coalesce(prd_cost, 0) AS prd_cost,
       CASE upper(trim(prd_line, ' ')) WHEN 'M' THEN 'Mountain' WHEN 'R' THEN 'Road'
            WHEN 'S' THEN 'Other Sales' WHEN 'T' THEN 'Touring' ELSE 'n/a' END AS prd_line,
       prd_start_dt,
       CAST(lead(prd_start_dt) OVER (PARTITION BY prd_key
            ORDER BY prd_start_dt ASC NULLS FIRST, prd_id ASC NULLS FIRST, prd_nm ASC NULLS FIRST,
                     prd_cost ASC NULLS FIRST, prd_line ASC NULLS FIRST, prd_end_dt ASC NULLS FIRST)
            - INTERVAL 1 DAY AS DATE) AS prd_end_dt,
       TIMESTAMP '2025-01-01 00:00:00' AS dwh_create_date
FROM crm_prd_info
"""

SILVER_SALES_COLUMNS_SQL = """
sls_ord_num, sls_prd_key, sls_cust_id,
       CASE WHEN sls_order_dt <> 0 AND length(CAST(sls_order_dt AS VARCHAR)) = 8
            THEN CAST(try_strptime(CAST(sls_order_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS sls_order_dt,
       CASE WHEN sls_ship_dt <> 0 AND length(CAST(sls_ship_dt AS VARCHAR)) = 8
            THEN CAST(try_strptime(CAST(sls_ship_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS sls_ship_dt,
       CASE WHEN sls_due_dt <> 0 AND length(CAST(sls_due_dt AS VARCHAR)) = 8
            THEN CAST(try_strptime(CAST(sls_due_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS sls_due_dt,
       CAST(CASE WHEN sls_sales IS NULL OR sls_sales <= 0
                   OR CAST(sls_sales AS BIGINT) <> CAST(sls_quantity AS BIGINT) * abs(CAST(sls_price AS BIGINT))
                 THEN CAST(sls_quantity AS BIGINT) * abs(CAST(sls_price AS BIGINT))
                 ELSE sls_sales END AS INTEGER) AS sls_sales,
       sls_quantity,
       CAST(CASE WHEN sls_price IS NULL OR sls_price <= 0
                 THEN CAST(sls_sales AS BIGINT) // NULLIF(CAST(sls_quantity AS BIGINT), 0)
                 ELSE sls_price END AS INTEGER) AS sls_price,
       TIMESTAMP '2025-01-01 00:00:00' AS dwh_create_date
"""

SILVER_SALES_SQL = f"SELECT {SILVER_SALES_COLUMNS_SQL} FROM crm_sales_details"

SILVER_DEMOGRAPHICS_SQL = """
SELECT CASE WHEN upper(substring(cid, 1, 3)) = 'NAS' THEN substring(cid, 4) ELSE cid END AS cid,
       CASE WHEN bdate <= DATE '2025-01-01' THEN bdate END AS bdate,
       CASE upper(trim(gen, ' ')) WHEN 'F' THEN 'Female' WHEN 'FEMALE' THEN 'Female'
            WHEN 'M' THEN 'Male' WHEN 'MALE' THEN 'Male' ELSE 'n/a' END AS gen,
       TIMESTAMP '2025-01-01 00:00:00' AS dwh_create_date
FROM erp_cust_az12
"""

SILVER_LOCATIONS_SQL = """
SELECT replace(cid, '-', '') AS cid,
       CASE WHEN trim(cntry, ' ') IS NULL OR trim(cntry, ' ') = '' THEN 'n/a'
            WHEN upper(trim(cntry, ' ')) = 'DE' THEN 'Germany'
            WHEN upper(trim(cntry, ' ')) IN ('US', 'USA') THEN 'United States'
            ELSE trim(cntry, ' ') END AS cntry,
       TIMESTAMP '2025-01-01 00:00:00' AS dwh_create_date
FROM erp_loc_a101
"""

SILVER_CATEGORIES_SQL = """
SELECT id, cat, subcat, maintenance, TIMESTAMP '2025-01-01 00:00:00' AS dwh_create_date
FROM erp_px_cat_g1v2
"""

# The six silver tables as common table expressions, for SQL that builds on them.
SILVER_CTES_SQL = f"""
silver_customers AS ({SILVER_CUSTOMERS_SQL}),
silver_products AS ({SILVER_PRODUCTS_SQL}),
silver_sales AS ({SILVER_SALES_SQL}),
silver_demographics AS ({SILVER_DEMOGRAPHICS_SQL}),
silver_locations AS ({SILVER_LOCATIONS_SQL}),
silver_categories AS ({SILVER_CATEGORIES_SQL})
"""
