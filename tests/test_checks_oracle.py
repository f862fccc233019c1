"""The quality checks agree with their expected-result SQL, on the regular and the odd tables."""

from __future__ import annotations

import os

import pytest

from layercake import jobs
from layercake.plans import checks as C
from tests.conftest import data_dir
from tests.oracle import assert_same_rows

CASES = [
    (jobs.customer_id_violations, C.CUSTOMER_ID_VIOLATIONS_SQL),
    (jobs.untrimmed_customer_names, C.UNTRIMMED_CUSTOMER_NAMES_SQL),
    (jobs.customer_code_domains, C.CUSTOMER_CODE_DOMAINS_SQL),
    (jobs.product_id_violations, C.PRODUCT_ID_VIOLATIONS_SQL),
    (jobs.products_without_category, C.PRODUCTS_WITHOUT_CATEGORY_SQL),
    (jobs.products_never_sold, C.PRODUCTS_NEVER_SOLD_SQL),
    (jobs.negative_or_null_costs, C.NEGATIVE_OR_NULL_COSTS_SQL),
    (jobs.product_line_domain, C.PRODUCT_LINE_DOMAIN_SQL),
    (jobs.product_date_order_violations, C.PRODUCT_DATE_ORDER_VIOLATIONS_SQL),
    (jobs.validity_preview, C.VALIDITY_PREVIEW_MULTI_VERSION_SQL),
    (jobs.untrimmed_categories, C.UNTRIMMED_CATEGORIES_SQL),
    (jobs.category_domains, C.CATEGORY_DOMAINS_SQL),
    (jobs.untrimmed_sales_keys, C.UNTRIMMED_SALES_KEYS_SQL),
    (jobs.sales_unknown_products, C.SALES_UNKNOWN_PRODUCTS_SQL),
    (jobs.sales_unknown_customers, C.SALES_UNKNOWN_CUSTOMERS_SQL),
    (jobs.invalid_sales_dates, C.INVALID_SALES_DATES_SQL),
    (jobs.sales_date_order_violations, C.SALES_DATE_ORDER_VIOLATIONS_SQL),
    (jobs.measure_violations, C.MEASURE_VIOLATIONS_SQL),
    (jobs.measure_repair_preview, C.MEASURE_REPAIR_PREVIEW_SQL),
    (jobs.birthdates_out_of_range, C.BIRTHDATES_OUT_OF_RANGE_SQL),
    (jobs.gender_mapping_audit, C.GENDER_MAPPING_AUDIT_SQL),
    (jobs.country_mapping_audit, C.COUNTRY_MAPPING_AUDIT_SQL),
    (jobs.silver_measure_violations, C.SILVER_MEASURE_VIOLATIONS_SQL),
    (jobs.silver_validity_violations, C.SILVER_VALIDITY_VIOLATIONS_SQL),
    (jobs.customer_join_fanout, C.CUSTOMER_JOIN_FANOUT_SQL),
    (jobs.product_join_fanout, C.PRODUCT_JOIN_FANOUT_SQL),
    (jobs.duplicate_current_products, C.DUPLICATE_CURRENT_PRODUCTS_SQL),
    (jobs.gender_source_conflicts, C.GENDER_SOURCE_CONFLICTS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, job, sql, folder):
    path = os.path.join(data_dir(), folder)
    assert_same_rows(job(spark, path), sql, path)
