"""The silver models, the star and its analytics agree with their expected-result SQL."""

from __future__ import annotations

import os

import pytest

from layercake import jobs
from layercake.plans import analytics as A
from layercake.plans import gold as G
from layercake.plans import history as H
from layercake.plans import insights as I
from layercake.plans import marketing as M
from layercake.plans import orders as O
from layercake.plans import silver as SV
from tests.conftest import data_dir
from tests.oracle import assert_same_rows

CASES = [
    (jobs.silver_customers, SV.SILVER_CUSTOMERS_SQL),
    (jobs.silver_products, SV.SILVER_PRODUCTS_SQL),
    (jobs.silver_sales, SV.SILVER_SALES_SQL),
    (jobs.silver_demographics, SV.SILVER_DEMOGRAPHICS_SQL),
    (jobs.silver_locations, SV.SILVER_LOCATIONS_SQL),
    (jobs.silver_categories, SV.SILVER_CATEGORIES_SQL),
    (jobs.dim_customers, G.DIM_CUSTOMERS_SQL),
    (jobs.dim_products, G.DIM_PRODUCTS_SQL),
    (jobs.sales_by_country_category, A.SALES_BY_COUNTRY_CATEGORY_SQL),
    (jobs.monthly_sales_trend, A.MONTHLY_SALES_TREND_SQL),
    (jobs.cumulative_monthly_sales, A.CUMULATIVE_MONTHLY_SALES_SQL),
    (jobs.top_customers_by_revenue, A.TOP_CUSTOMERS_BY_REVENUE_SQL),
    (jobs.product_performance, A.PRODUCT_PERFORMANCE_SQL),
    (jobs.customer_order_summary, A.CUSTOMER_ORDER_SUMMARY_SQL),
    (jobs.category_share_of_sales, A.CATEGORY_SHARE_OF_SALES_SQL),
    (jobs.yearly_product_growth, A.YEARLY_PRODUCT_GROWTH_SQL),
    (jobs.sales_by_product_line_year, A.SALES_BY_PRODUCT_LINE_YEAR_SQL),
    (jobs.shipping_lead_times, A.SHIPPING_LEAD_TIMES_SQL),
    (jobs.customers_without_orders, A.CUSTOMERS_WITHOUT_ORDERS_SQL),
    (jobs.customers_by_country_gender, A.CUSTOMERS_BY_COUNTRY_GENDER_SQL),
    (jobs.orphan_facts, A.ORPHAN_FACTS_SQL),
    (jobs.gross_margin_by_category_year, A.GROSS_MARGIN_BY_CATEGORY_YEAR_SQL),
    (jobs.silver_code_domains, I.SILVER_CODE_DOMAINS_SQL),
    (jobs.product_versions_as_of, I.PRODUCT_VERSIONS_AS_OF_SQL),
    (jobs.reconcile_sales_layers, I.RECONCILE_SALES_LAYERS_SQL),
    (jobs.customer_age_bands, I.CUSTOMER_AGE_BANDS_SQL),
    (jobs.repeat_purchase_rate, A.REPEAT_PURCHASE_RATE_SQL),
    (jobs.customer_history, H.CUSTOMER_HISTORY_SQL),
    (jobs.recommend_products, M.RECOMMEND_PRODUCTS_SQL),
    (jobs.repair_order_lines, O.REPAIR_ORDER_LINES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, job, sql, folder):
    path = os.path.join(data_dir(), folder)
    assert_same_rows(job(spark, path), sql, path)
