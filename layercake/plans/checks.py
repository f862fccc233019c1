"""The warehouse's named quality checks, over bronze, silver and the assembled star.

Each function takes the tables it reads and returns the violations (empty means pass).
Text keys are compared as the warehouse joins them: trailing spaces removed, case ignored.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layercake import functions as fx
from layercake import schemas as S
from layercake.operators import quality as Q
from layercake.operators.dimensional import derive_validity
from layercake.plans.gold import STAR_CTES_SQL, assemble_customers, assemble_products
from layercake.plans.silver import SILVER_CTES_SQL, VERSION_TIEBREAK

OLDEST_BIRTHDATE = dt.date(1924, 1, 1)


# -- customers --------------------------------------------------------------------------------
def customer_id_violations(customers: DataFrame) -> DataFrame:
    return Q.key_violations(customers, ["cst_id"]).select("cst_id", "row_count")


def untrimmed_customer_names(customers: DataFrame) -> DataFrame:
    return Q.untrimmed_rows(customers, ["cst_firstname", "cst_lastname"]).select(
        "cst_id", "cst_key", "cst_firstname", "cst_lastname"
    )


def untrimmed_product_names(products: DataFrame) -> DataFrame:
    return Q.untrimmed_rows(products, ["prd_nm"]).select("prd_id", "prd_key", "prd_nm")


def customer_code_domains(customers: DataFrame) -> DataFrame:
    return Q.value_domains(customers, ["cst_marital_status", "cst_gndr"])


# -- products ---------------------------------------------------------------------------------
def product_id_violations(products: DataFrame) -> DataFrame:
    return Q.key_violations(products, ["prd_id"]).select("prd_id", "row_count")


def products_without_category(products: DataFrame, categories: DataFrame) -> DataFrame:
    with_cat = products.select("prd_id", "prd_key", fx.category_id("prd_key").alias("cat_id"))
    return Q.unmatched_keys(with_cat, fx.match_key("cat_id"), categories, fx.match_key("id"))


def products_never_sold(products: DataFrame, sales: DataFrame) -> DataFrame:
    numbered = products.select("prd_id", "prd_key", fx.product_number("prd_key").alias("product_number"))
    return Q.unmatched_keys(numbered, fx.match_key("product_number"), sales, fx.match_key("sls_prd_key"))


def negative_or_null_costs(products: DataFrame) -> DataFrame:
    return Q.negative_or_null(products, "prd_cost").select("prd_id", "prd_key", "prd_cost")


def product_line_domain(products: DataFrame) -> DataFrame:
    return products.select("prd_line").distinct()


def product_date_order_violations(products: DataFrame) -> DataFrame:
    return Q.date_order_violations(products, [("prd_start_dt", "prd_end_dt")]).select(
        "prd_id", "prd_key", "prd_start_dt", "prd_end_dt"
    )


def validity_preview(products: DataFrame, keys: Sequence[str] | DataFrame) -> DataFrame:
    """Chosen raw product keys' versions with their source and rebuilt end dates.

    ``keys`` is a list of raw keys or a one-column DataFrame of them (for long selections,
    which then travel by join instead of inside the plan). Selecting by the exact raw key
    keeps every version of it, so the rebuilt dates are those of the whole history.
    """
    if isinstance(keys, DataFrame):
        chosen = products.join(keys.select(F.col(keys.columns[0]).alias("prd_key")).distinct(), "prd_key", "left_semi")
    else:
        chosen = products.where(F.col("prd_key").isin(list(keys)))
    rebuilt = derive_validity(chosen, ["prd_key"], "prd_start_dt", VERSION_TIEBREAK, "derived_end_dt")
    return rebuilt.select("prd_id", "prd_key", "prd_start_dt", "prd_end_dt", "derived_end_dt")


def multi_version_keys(products: DataFrame) -> DataFrame:
    """Raw product keys with more than one version: the histories worth reviewing."""
    return products.where(F.col("prd_key").isNotNull()).groupBy("prd_key").count().where("count > 1").select("prd_key")


# -- categories -------------------------------------------------------------------------------
def untrimmed_categories(categories: DataFrame) -> DataFrame:
    return Q.untrimmed_rows(categories, ["cat", "subcat", "maintenance"]).select("id", "cat", "subcat", "maintenance")


def category_domains(categories: DataFrame) -> DataFrame:
    return Q.value_domains(categories, ["cat", "subcat", "maintenance"])


# -- sales ------------------------------------------------------------------------------------
def untrimmed_sales_keys(sales: DataFrame) -> DataFrame:
    return Q.untrimmed_rows(sales, ["sls_ord_num", "sls_prd_key"]).select("sls_ord_num", "sls_prd_key", "sls_cust_id")


def sales_unknown_products(sales: DataFrame, silver_products: DataFrame) -> DataFrame:
    return Q.unmatched_keys(sales, fx.match_key("sls_prd_key"), silver_products, fx.match_key("prd_key")).select(
        "sls_ord_num", "sls_prd_key", "sls_cust_id"
    )


def sales_unknown_customers(sales: DataFrame, customers: DataFrame) -> DataFrame:
    return Q.unmatched_keys(sales, F.col("sls_cust_id"), customers, F.col("cst_id")).select(
        "sls_ord_num", "sls_prd_key", "sls_cust_id"
    )


def invalid_sales_dates(sales: DataFrame) -> DataFrame:
    return Q.invalid_int_dates(sales, ["sls_order_dt", "sls_ship_dt", "sls_due_dt"], ["sls_ord_num"])


def sales_date_order_violations(sales: DataFrame) -> DataFrame:
    return Q.date_order_violations(sales, [("sls_order_dt", "sls_ship_dt"), ("sls_order_dt", "sls_due_dt")]).select(
        "sls_ord_num", "sls_order_dt", "sls_ship_dt", "sls_due_dt"
    )


def measure_violations(sales: DataFrame) -> DataFrame:
    return Q.measure_violations(sales, "sls_sales", "sls_quantity", "sls_price")


def measure_repair_preview(sales: DataFrame) -> DataFrame:
    return Q.measure_repair_preview(sales, "sls_sales", "sls_quantity", "sls_price")


def preview_sales(sales: DataFrame, where=None, n: int = 1000) -> DataFrame:
    return Q.preview(sales, n, where)


# -- ERP demographics and locations -----------------------------------------------------------
def birthdates_out_of_range(demographics: DataFrame, as_of: dt.datetime) -> DataFrame:
    return Q.dates_out_of_range(demographics, "bdate", OLDEST_BIRTHDATE, as_of.date())


def gender_mapping_audit(demographics: DataFrame) -> DataFrame:
    return Q.mapping_audit(demographics, "gen", fx.decode_codes("gen", S.ERP_GENDER_CODES), "gender")


def country_mapping_audit(locations: DataFrame) -> DataFrame:
    return Q.mapping_audit(locations, "cntry", fx.standardize_values("cntry", S.COUNTRY_ALIASES), "country")


# -- silver and assembly ----------------------------------------------------------------------
def silver_measure_violations(silver_sales: DataFrame) -> DataFrame:
    return Q.measure_violations(silver_sales, "sls_sales", "sls_quantity", "sls_price")


def silver_validity_violations(silver_products: DataFrame) -> DataFrame:
    return Q.date_order_violations(silver_products, [("prd_start_dt", "prd_end_dt")]).select(
        "prd_id", "cat_id", "prd_key", "prd_start_dt", "prd_end_dt"
    )


def customer_join_fanout(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    joined = assemble_customers(customers, demographics, locations)
    return joined.groupBy(F.col("customer_id").alias("cst_id")).agg(F.count(F.lit(1)).alias("row_count")).where(
        "row_count >= 2"
    )


def product_join_fanout(products: DataFrame, categories: DataFrame) -> DataFrame:
    joined = assemble_products(products, categories)
    return joined.groupBy(F.col("product_id").alias("prd_id")).agg(F.count(F.lit(1)).alias("row_count")).where(
        "row_count >= 2"
    )


def duplicate_current_products(dim_products: DataFrame) -> DataFrame:
    """Product numbers (as joins compare them) on two or more dimension rows."""
    return dim_products.groupBy(fx.match_key("product_number").alias("_k")).agg(
        F.min("product_number").alias("product_number"), F.count(F.lit(1)).alias("row_count")
    ).where("row_count >= 2").select("product_number", "row_count")


def gender_source_conflicts(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    joined = assemble_customers(customers, demographics, locations)
    return joined.select("crm_gender", "erp_gender", "gender").distinct()


# Expected-result SQL (DuckDB dialect) over the bronze tables as views.
CUSTOMER_ID_VIOLATIONS_SQL = """
SELECT cst_id, count(*)::BIGINT AS row_count FROM crm_cust_info GROUP BY cst_id
HAVING count(*) > 1 OR cst_id IS NULL
"""

UNTRIMMED_CUSTOMER_NAMES_SQL = """
SELECT cst_id, cst_key, cst_firstname, cst_lastname FROM crm_cust_info
WHERE cst_firstname <> trim(cst_firstname, ' ') OR cst_lastname <> trim(cst_lastname, ' ')
"""

UNTRIMMED_PRODUCT_NAMES_SQL = """
SELECT prd_id, prd_key, prd_nm FROM crm_prd_info WHERE prd_nm <> trim(prd_nm, ' ')
"""

CUSTOMER_CODE_DOMAINS_SQL = """
SELECT DISTINCT 'cst_marital_status' AS column_name, cst_marital_status AS value FROM crm_cust_info
UNION SELECT DISTINCT 'cst_gndr', cst_gndr FROM crm_cust_info
"""

PRODUCT_ID_VIOLATIONS_SQL = """
SELECT prd_id, count(*)::BIGINT AS row_count FROM crm_prd_info GROUP BY prd_id
HAVING count(*) > 1 OR prd_id IS NULL
"""

PRODUCTS_WITHOUT_CATEGORY_SQL = """
SELECT prd_id, prd_key, replace(substring(prd_key, 1, 5), '-', '_') AS cat_id FROM crm_prd_info p
WHERE NOT EXISTS (SELECT 1 FROM erp_px_cat_g1v2 c
                  WHERE upper(rtrim(c.id, ' ')) = upper(rtrim(replace(substring(p.prd_key, 1, 5), '-', '_'), ' ')))
"""

PRODUCTS_NEVER_SOLD_SQL = """
SELECT prd_id, prd_key, substring(prd_key, 7) AS product_number FROM crm_prd_info p
WHERE NOT EXISTS (SELECT 1 FROM crm_sales_details s
                  WHERE upper(rtrim(s.sls_prd_key, ' ')) = upper(rtrim(substring(p.prd_key, 7), ' ')))
"""

NEGATIVE_OR_NULL_COSTS_SQL = """
SELECT prd_id, prd_key, prd_cost FROM crm_prd_info WHERE prd_cost IS NULL OR prd_cost < 0
"""

PRODUCT_LINE_DOMAIN_SQL = "SELECT DISTINCT prd_line FROM crm_prd_info"

PRODUCT_DATE_ORDER_VIOLATIONS_SQL = """
SELECT prd_id, prd_key, prd_start_dt, prd_end_dt FROM crm_prd_info WHERE prd_end_dt < prd_start_dt
"""

# validity_preview over every raw key that has more than one version.
VALIDITY_PREVIEW_MULTI_VERSION_SQL = """
SELECT prd_id, prd_key, prd_start_dt, prd_end_dt,
       CAST(lead(prd_start_dt) OVER (PARTITION BY prd_key
            ORDER BY prd_start_dt ASC NULLS FIRST, prd_id ASC NULLS FIRST, prd_nm ASC NULLS FIRST,
                     prd_cost ASC NULLS FIRST, prd_line ASC NULLS FIRST, prd_end_dt ASC NULLS FIRST)
            - INTERVAL 1 DAY AS DATE) AS derived_end_dt
FROM crm_prd_info
WHERE prd_key IN (SELECT prd_key FROM crm_prd_info WHERE prd_key IS NOT NULL GROUP BY prd_key HAVING count(*) > 1)
"""

UNTRIMMED_CATEGORIES_SQL = """
SELECT id, cat, subcat, maintenance FROM erp_px_cat_g1v2
WHERE cat <> trim(cat, ' ') OR subcat <> trim(subcat, ' ') OR maintenance <> trim(maintenance, ' ')
"""

CATEGORY_DOMAINS_SQL = """
SELECT DISTINCT 'cat' AS column_name, cat AS value FROM erp_px_cat_g1v2
UNION SELECT DISTINCT 'subcat', subcat FROM erp_px_cat_g1v2
UNION SELECT DISTINCT 'maintenance', maintenance FROM erp_px_cat_g1v2
"""

UNTRIMMED_SALES_KEYS_SQL = """
SELECT sls_ord_num, sls_prd_key, sls_cust_id FROM crm_sales_details
WHERE sls_ord_num <> trim(sls_ord_num, ' ') OR sls_prd_key <> trim(sls_prd_key, ' ')
"""

SALES_UNKNOWN_PRODUCTS_SQL = """
SELECT sls_ord_num, sls_prd_key, sls_cust_id FROM crm_sales_details s
WHERE NOT EXISTS (SELECT 1 FROM crm_prd_info p
                  WHERE upper(rtrim(substring(p.prd_key, 7), ' ')) = upper(rtrim(s.sls_prd_key, ' ')))
"""

SALES_UNKNOWN_CUSTOMERS_SQL = """
SELECT sls_ord_num, sls_prd_key, sls_cust_id FROM crm_sales_details s
WHERE NOT EXISTS (SELECT 1 FROM crm_cust_info c WHERE c.cst_id = s.sls_cust_id)
"""

INVALID_SALES_DATES_SQL = """
SELECT sls_ord_num, column_name, nullif(value, 0) AS value FROM (
  SELECT sls_ord_num, 'sls_order_dt' AS column_name, sls_order_dt AS value FROM crm_sales_details
  UNION ALL SELECT sls_ord_num, 'sls_ship_dt', sls_ship_dt FROM crm_sales_details
  UNION ALL SELECT sls_ord_num, 'sls_due_dt', sls_due_dt FROM crm_sales_details)
WHERE value <= 0 OR length(CAST(value AS VARCHAR)) <> 8 OR value > 20500101 OR value < 19000101
"""

SALES_DATE_ORDER_VIOLATIONS_SQL = """
SELECT sls_ord_num, sls_order_dt, sls_ship_dt, sls_due_dt FROM crm_sales_details
WHERE sls_order_dt > sls_ship_dt OR sls_order_dt > sls_due_dt
"""

_BREAKS_RULE = """sls_sales IS NULL OR sls_quantity IS NULL OR sls_price IS NULL
   OR sls_sales <= 0 OR sls_quantity <= 0 OR sls_price <= 0
   OR CAST(sls_sales AS BIGINT) <> CAST(sls_quantity AS BIGINT) * sls_price"""

MEASURE_VIOLATIONS_SQL = f"""
SELECT DISTINCT sls_sales, sls_quantity, sls_price FROM crm_sales_details WHERE {_BREAKS_RULE}
"""

MEASURE_REPAIR_PREVIEW_SQL = f"""
SELECT DISTINCT
  CAST(CASE WHEN sls_sales IS NULL OR sls_sales <= 0
              OR CAST(sls_sales AS BIGINT) <> CAST(sls_quantity AS BIGINT) * abs(CAST(sls_price AS BIGINT))
            THEN CAST(sls_quantity AS BIGINT) * abs(CAST(sls_price AS BIGINT)) ELSE sls_sales END AS INTEGER) AS sls_sales,
  sls_quantity,
  CAST(CASE WHEN sls_price IS NULL OR sls_price <= 0
            THEN CAST(sls_sales AS BIGINT) // NULLIF(CAST(sls_quantity AS BIGINT), 0)
            ELSE sls_price END AS INTEGER) AS sls_price
FROM crm_sales_details WHERE {_BREAKS_RULE}
"""

BIRTHDATES_OUT_OF_RANGE_SQL = """
SELECT DISTINCT bdate FROM erp_cust_az12 WHERE bdate < DATE '1924-01-01' OR bdate > DATE '2025-01-01'
"""

GENDER_MAPPING_AUDIT_SQL = """
SELECT DISTINCT gen, CASE upper(trim(gen, ' ')) WHEN 'F' THEN 'Female' WHEN 'FEMALE' THEN 'Female'
                     WHEN 'M' THEN 'Male' WHEN 'MALE' THEN 'Male' ELSE 'n/a' END AS gender
FROM erp_cust_az12
"""

COUNTRY_MAPPING_AUDIT_SQL = """
SELECT DISTINCT cntry,
       CASE WHEN trim(cntry, ' ') IS NULL OR trim(cntry, ' ') = '' THEN 'n/a'
            WHEN upper(trim(cntry, ' ')) = 'DE' THEN 'Germany'
            WHEN upper(trim(cntry, ' ')) IN ('US', 'USA') THEN 'United States'
            ELSE trim(cntry, ' ') END AS country
FROM erp_loc_a101
"""

SILVER_MEASURE_VIOLATIONS_SQL = f"""
WITH {SILVER_CTES_SQL}
SELECT DISTINCT sls_sales, sls_quantity, sls_price FROM silver_sales WHERE {_BREAKS_RULE}
"""

SILVER_VALIDITY_VIOLATIONS_SQL = f"""
WITH {SILVER_CTES_SQL}
SELECT prd_id, cat_id, prd_key, prd_start_dt, prd_end_dt FROM silver_products WHERE prd_end_dt < prd_start_dt
"""

CUSTOMER_JOIN_FANOUT_SQL = f"""
WITH {STAR_CTES_SQL}
SELECT customer_id AS cst_id, count(*)::BIGINT AS row_count FROM assembled_customers
GROUP BY customer_id HAVING count(*) >= 2
"""

PRODUCT_JOIN_FANOUT_SQL = f"""
WITH {STAR_CTES_SQL}
SELECT product_id AS prd_id, count(*)::BIGINT AS row_count FROM assembled_products
GROUP BY product_id HAVING count(*) >= 2
"""

DUPLICATE_CURRENT_PRODUCTS_SQL = f"""
WITH {STAR_CTES_SQL}
SELECT min(product_number) AS product_number, count(*)::BIGINT AS row_count FROM dim_products
GROUP BY upper(rtrim(product_number, ' ')) HAVING count(*) >= 2
"""

GENDER_SOURCE_CONFLICTS_SQL = f"""
WITH {STAR_CTES_SQL}
SELECT DISTINCT crm_gender, erp_gender, gender FROM assembled_customers
"""
