"""Dimension and fact rules on small made-up silver rows."""

from __future__ import annotations

import datetime as dt

from layercake.plans import checks as C
from layercake.plans import gold as G

TS = dt.datetime(2025, 1, 1)
D = dt.date(2020, 1, 1)


def _customers(spark):
    customers = spark.createDataFrame([
        (1, "CU1", "A", "One", "Single", "n/a", D, TS),
        (2, "CU2", "B", "Two", "Married", "Male", D, TS),
        (3, "CU3", "C", "Three", "n/a", "n/a", D, TS),
    ], "cst_id bigint, cst_key string, cst_firstname string, cst_lastname string, cst_marital_status string, "
       "cst_gndr string, cst_create_date date, dwh_create_date timestamp_ntz")
    demographics = spark.createDataFrame([("cu1 ", D, "Female", TS), ("CU2", D, "Female", TS)],
                                         "cid string, bdate date, gen string, dwh_create_date timestamp_ntz")
    locations = spark.createDataFrame([("CU2", "n/a", TS), ("CU3", "France", TS), ("CU3", "Germany", TS)],
                                      "cid string, cntry string, dwh_create_date timestamp_ntz")
    return customers, demographics, locations


def test_customer_dimension_rules(spark):
    dim = G.dim_customers(*_customers(spark))
    rows = {(r.customer_id, r.country): r for r in dim.collect()}
    assert rows[(1, None)].gender == "Female"      # no location: NULL country; ERP gender fills n/a
    assert rows[(2, "n/a")].gender == "Male"       # blank location stays n/a; CRM gender wins
    assert {c for i, c in rows if i == 3} == {"France", "Germany"}  # two location rows, two dimension rows
    assert sorted(r.customer_key for r in dim.collect()) == [1, 2, 3, 4]
    fanout = {r.cst_id: r.row_count for r in C.customer_join_fanout(*_customers(spark)).collect()}
    assert fanout == {3: 2}


def test_two_current_versions_double_the_sale(spark):
    products = spark.createDataFrame([
        (10, "AA_BB", "X", "x", 5, "Road", D, None, TS),
        (11, "CC_DD", "X", "x", 6, "Road", D, None, TS),
        (12, "AA_BB", "Y", "y", 7, "Road", D, dt.date(2020, 6, 1), TS),  # ended: not current
    ], "prd_id bigint, cat_id string, prd_key string, prd_nm string, prd_cost int, prd_line string, "
       "prd_start_dt date, prd_end_dt date, dwh_create_date timestamp_ntz")
    categories = spark.createDataFrame([("AA_BB", "Bikes", "Road", "Yes", TS)],
                                       "id string, cat string, subcat string, maintenance string, dwh_create_date timestamp_ntz")
    sales = spark.createDataFrame([
        ("SO1", "x ", 1, D, D, D, 10, 1, 10, TS),   # matches both current versions of X
        ("SO2", "Z", 1, D, D, D, 10, 1, 10, TS),    # unknown product: kept, NULL key
    ], "sls_ord_num string, sls_prd_key string, sls_cust_id bigint, sls_order_dt date, sls_ship_dt date, "
       "sls_due_dt date, sls_sales int, sls_quantity int, sls_price int, dwh_create_date timestamp_ntz")
    dp = G.dim_products(products, categories)
    assert dp.count() == 2
    assert {r.category for r in dp.collect()} == {"Bikes", None}   # CC_DD has no category row
    dc = G.dim_customers(*_customers(spark))
    fact = G.fact_sales(sales, dc, dp)
    lines = [(r.order_number, r.product_key) for r in fact.collect()]
    assert sorted(n for n, _ in lines) == ["SO1", "SO1", "SO2"]
    assert [k for n, k in lines if n == "SO2"] == [None]
    assert [(r.product_number, r.row_count) for r in C.duplicate_current_products(dp).collect()] == [("X", 2)]
