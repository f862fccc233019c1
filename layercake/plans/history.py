"""The history of customer attributes with validity dates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from layercake.operators.dimensional import latest_per_key
from layercake.plans.silver import CUSTOMER_TIEBREAK, SILVER_CUSTOMERS_SQL, silver_customer_columns
from layercake.sources.landed import DELIVERY_BRONZE_CTES_SQL

#: Cleansed column -> its name in the history.
ATTRIBUTES = {
    "cst_key": "customer_number", "cst_firstname": "first_name", "cst_lastname": "last_name",
    "cst_marital_status": "marital_status", "cst_gndr": "gender",
}


def customer_history(records: DataFrame, as_of: dt.datetime) -> DataFrame:
    """One row per customer and version of their attributes, from all raw customer records received.

    One record counts for each customer and creation date: the one that the cleansed customer table would
    choose. A record that changes nothing continues its version. A version ends on the day before the next
    one begins; the last has no end, and records without a date come first.

    Repeated records are dropped before any are gathered, so what a customer brings to one task is
    bounded by the number of dates.
    """
    dated = latest_per_key(records.where(F.col("cst_id").isNotNull()), ["cst_id", "cst_create_date"], "cst_create_date", CUSTOMER_TIEBREAK)
    cleansed = dated.select(*silver_customer_columns(as_of)).select(
        F.col("cst_id").alias("customer_id"), *[F.col(c).alias(name) for c, name in ATTRIBUTES.items()], F.col("cst_create_date").alias("valid_from"))
    in_time = Window.partitionBy("customer_id").orderBy(F.asc_nulls_first("valid_from"))
    now = F.struct(*ATTRIBUTES.values())
    versions = cleansed.withColumn("_same", now.eqNullSafe(F.lag(now).over(in_time))).where(~F.col("_same"))
    return versions.select(
        "customer_id", F.row_number().over(in_time).alias("version"), *ATTRIBUTES.values(), "valid_from",
        F.date_sub(F.lead("valid_from").over(in_time), 1).alias("valid_to"))


# Expected-result SQL (DuckDB dialect) over the bronze tables and landed lines as views.
_DATED_CUSTOMERS_SQL = SILVER_CUSTOMERS_SQL.replace("FROM crm_cust_info WHERE", "FROM all_customers WHERE").replace(
    "PARTITION BY cst_id", "PARTITION BY cst_id, cst_create_date")
_ATTRIBUTES_SQL = ", ".join(f"{c} AS {name}" for c, name in ATTRIBUTES.items())
CUSTOMER_HISTORY_SQL = f"""
WITH {DELIVERY_BRONZE_CTES_SQL.replace("crm_cust_info AS (", "delivered_customers AS (", 1)},
all_customers AS (SELECT * FROM crm_cust_info UNION ALL SELECT * FROM delivered_customers),
dated AS (SELECT cst_id AS customer_id, {_ATTRIBUTES_SQL}, cst_create_date AS valid_from FROM ({_DATED_CUSTOMERS_SQL})),
compared AS (
  SELECT *, row(customer_number, first_name, last_name, marital_status, gender) AS now,
         lag(row(customer_number, first_name, last_name, marital_status, gender)) OVER w AS before, row_number() OVER w AS nth
  FROM dated WINDOW w AS (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST)
)
SELECT customer_id, (row_number() OVER w)::INTEGER AS version, customer_number, first_name, last_name, marital_status, gender,
       valid_from, lead(valid_from) OVER w - 1 AS valid_to
FROM compared WHERE nth = 1 OR now IS DISTINCT FROM before
WINDOW w AS (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST)
"""
