"""Declared schemas of the warehouse layers and the code lists used to cleanse them.

Every table is declared up front and applied on read or write; nothing is inferred.
Bronze tables hold the source extracts as typed but uncleansed rows, silver tables the
cleansed rows stamped with their load time, and gold the star of two dimensions and one fact.
"""

from __future__ import annotations

from pyspark.sql import types as T

TEXT_LIMIT = 50  # declared width of every text column in bronze and silver

BRONZE_CUSTOMERS = T.StructType([
    T.StructField("cst_id", T.LongType()),
    T.StructField("cst_key", T.StringType()),
    T.StructField("cst_firstname", T.StringType()),
    T.StructField("cst_lastname", T.StringType()),
    T.StructField("cst_marital_status", T.StringType()),
    T.StructField("cst_gndr", T.StringType()),
    T.StructField("cst_create_date", T.DateType()),
])

BRONZE_PRODUCTS = T.StructType([
    T.StructField("prd_id", T.LongType()),
    T.StructField("prd_key", T.StringType()),
    T.StructField("prd_nm", T.StringType()),
    T.StructField("prd_cost", T.IntegerType()),
    T.StructField("prd_line", T.StringType()),
    T.StructField("prd_start_dt", T.DateType()),
    T.StructField("prd_end_dt", T.DateType()),
])

BRONZE_SALES = T.StructType([
    T.StructField("sls_ord_num", T.StringType()),
    T.StructField("sls_prd_key", T.StringType()),
    T.StructField("sls_cust_id", T.LongType()),
    T.StructField("sls_order_dt", T.IntegerType()),
    T.StructField("sls_ship_dt", T.IntegerType()),
    T.StructField("sls_due_dt", T.IntegerType()),
    T.StructField("sls_sales", T.IntegerType()),
    T.StructField("sls_quantity", T.IntegerType()),
    T.StructField("sls_price", T.IntegerType()),
])

BRONZE_DEMOGRAPHICS = T.StructType([
    T.StructField("cid", T.StringType()),
    T.StructField("bdate", T.DateType()),
    T.StructField("gen", T.StringType()),
])

BRONZE_LOCATIONS = T.StructType([
    T.StructField("cid", T.StringType()),
    T.StructField("cntry", T.StringType()),
])

BRONZE_CATEGORIES = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("cat", T.StringType()),
    T.StructField("subcat", T.StringType()),
    T.StructField("maintenance", T.StringType()),
])

# Bronze tables by name, in load order.
BRONZE = {
    "crm_cust_info": BRONZE_CUSTOMERS,
    "crm_prd_info": BRONZE_PRODUCTS,
    "crm_sales_details": BRONZE_SALES,
    "erp_cust_az12": BRONZE_DEMOGRAPHICS,
    "erp_loc_a101": BRONZE_LOCATIONS,
    "erp_px_cat_g1v2": BRONZE_CATEGORIES,
}

# Base name of a landed extract file (lower case, no extension) -> bronze table it loads.
FILE_TABLES = {
    "cust_info": "crm_cust_info",
    "prd_info": "crm_prd_info",
    "sales_details": "crm_sales_details",
    "cust_az12": "erp_cust_az12",
    "loc_a101": "erp_loc_a101",
    "px_cat_g1v2": "erp_px_cat_g1v2",
}

LOAD_STAMP = T.StructField("dwh_create_date", T.TimestampNTZType())


def _with_stamp(fields):
    return T.StructType(list(fields) + [LOAD_STAMP])


SILVER_CUSTOMERS = _with_stamp(BRONZE_CUSTOMERS.fields)
SILVER_PRODUCTS = _with_stamp([
    T.StructField("prd_id", T.LongType()),
    T.StructField("cat_id", T.StringType()),
    T.StructField("prd_key", T.StringType()),
    T.StructField("prd_nm", T.StringType()),
    T.StructField("prd_cost", T.IntegerType()),
    T.StructField("prd_line", T.StringType()),
    T.StructField("prd_start_dt", T.DateType()),
    T.StructField("prd_end_dt", T.DateType()),
])
SILVER_SALES = _with_stamp([
    T.StructField("sls_ord_num", T.StringType()),
    T.StructField("sls_prd_key", T.StringType()),
    T.StructField("sls_cust_id", T.LongType()),
    T.StructField("sls_order_dt", T.DateType()),
    T.StructField("sls_ship_dt", T.DateType()),
    T.StructField("sls_due_dt", T.DateType()),
    T.StructField("sls_sales", T.IntegerType()),
    T.StructField("sls_quantity", T.IntegerType()),
    T.StructField("sls_price", T.IntegerType()),
])
SILVER_DEMOGRAPHICS = _with_stamp(BRONZE_DEMOGRAPHICS.fields)
SILVER_LOCATIONS = _with_stamp(BRONZE_LOCATIONS.fields)
SILVER_CATEGORIES = _with_stamp(BRONZE_CATEGORIES.fields)

SILVER = {
    "crm_cust_info": SILVER_CUSTOMERS,
    "crm_prd_info": SILVER_PRODUCTS,
    "crm_sales_details": SILVER_SALES,
    "erp_cust_az12": SILVER_DEMOGRAPHICS,
    "erp_loc_a101": SILVER_LOCATIONS,
    "erp_px_cat_g1v2": SILVER_CATEGORIES,
}

DIM_CUSTOMERS = T.StructType([
    T.StructField("customer_key", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("customer_number", T.StringType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("marital_status", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("birthdate", T.DateType()),
    T.StructField("create_date", T.DateType()),
])

DIM_PRODUCTS = T.StructType([
    T.StructField("product_key", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("product_number", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("category_id", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("subcategory", T.StringType()),
    T.StructField("maintenance", T.StringType()),
    T.StructField("cost", T.IntegerType()),
    T.StructField("product_line", T.StringType()),
    T.StructField("start_date", T.DateType()),
])

FACT_SALES = T.StructType([
    T.StructField("order_number", T.StringType()),
    T.StructField("product_key", T.LongType()),
    T.StructField("customer_key", T.LongType()),
    T.StructField("order_date", T.DateType()),
    T.StructField("shipping_date", T.DateType()),
    T.StructField("due_date", T.DateType()),
    T.StructField("sales_amount", T.IntegerType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("price", T.IntegerType()),
])

GOLD = {
    "dim_customers": DIM_CUSTOMERS,
    "dim_products": DIM_PRODUCTS,
    "fact_sales": FACT_SALES,
}

# Closed code lists: trimmed, upper-cased code -> label. Anything else becomes UNKNOWN.
UNKNOWN = "n/a"
MARITAL_STATUS_CODES = {"M": "Married", "S": "Single"}
CRM_GENDER_CODES = {"M": "Male", "F": "Female"}
PRODUCT_LINE_CODES = {"M": "Mountain", "R": "Road", "S": "Other Sales", "T": "Touring"}
ERP_GENDER_CODES = {"F": "Female", "FEMALE": "Female", "M": "Male", "MALE": "Male"}
# Open list: known country aliases (trimmed, upper-cased) -> name; other values pass through trimmed.
COUNTRY_ALIASES = {"DE": "Germany", "US": "United States", "USA": "United States"}
