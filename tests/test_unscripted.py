"""Queries without expected-result SQL, checked against exact or brute-force results."""

from __future__ import annotations

import os

import pytest

from layercake import jobs
from layercake.plans.gold import STAR_CTES_SQL
from tests.conftest import data_dir
from tests.oracle import duckdb_rows


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_column_profile_against_exact_counts(spark, folder):
    path = os.path.join(data_dir(), folder)
    got = jobs.approx_column_profile(spark, path).collect()
    assert len(got) == 32
    for r in got:
        col = f'"{r.column_name}"'
        text = "max(length({c}))".format(c=col) if r.max_length is not None else "NULL"
        exact = duckdb_rows(
            f"SELECT count(*), count(*) - count({col}), count(DISTINCT {col}), {text} FROM {r.table_name}", path
        )[1][0]
        assert (r.rows, r.nulls) == exact[:2], r
        assert abs(r.approx_distinct - exact[2]) <= 0.05 * exact[2], (r, exact)
        assert r.max_length == exact[3], (r, exact)


def test_order_value_quantiles_within_rank_tolerance(spark, tiny_dir):
    got = {r.country: r for r in jobs.approx_order_value_quantiles(spark, tiny_dir).collect()}
    _, rows = duckdb_rows(
        f"WITH {STAR_CTES_SQL} SELECT country, order_number, coalesce(sum(sales_amount), 0) FROM star "
        "WHERE order_number IS NOT NULL GROUP BY country, order_number",
        tiny_dir,
    )
    by_country: dict = {}
    for country, _, value in rows:
        by_country.setdefault(country, []).append(value)
    assert set(got) == set(by_country)
    for country, values in by_country.items():
        values.sort()
        n = len(values)
        assert got[country].orders == n
        for q, estimate in ((0.5, got[country].median_value), (0.9, got[country].p90_value)):
            below = sum(v < estimate for v in values)
            at_most = sum(v <= estimate for v in values)
            # Some rank of the estimate lies within 1% of n (at least one rank) of q * n.
            assert below - max(1, 0.01 * n) <= q * n <= at_most + max(1, 0.01 * n), (country, q)


def test_preview_is_a_bounded_sample_of_passing_rows(spark, tiny_dir):
    sales = spark.read.parquet(os.path.join(tiny_dir, "crm_sales_details.parquet"))
    assert jobs.preview_sales(spark, tiny_dir).count() == min(1000, sales.count())
    few = jobs.preview_sales(spark, tiny_dir, where="sls_quantity > 2")
    passing = sales.where("sls_quantity > 2")
    assert few.count() == min(1000, passing.count())
    assert few.exceptAll(passing).count() == 0


def test_audits_agree_with_individual_checks(spark, tiny_dir):
    bronze = {(r.table_name, r.check_name): r.violations for r in jobs.audit_bronze(spark, tiny_dir).collect()}
    assert bronze[("crm_cust_info", "id_violations")] == jobs.customer_id_violations(spark, tiny_dir).count()
    assert bronze[("crm_prd_info", "without_category")] == jobs.products_without_category(spark, tiny_dir).count()
    assert bronze[("crm_sales_details", "unknown_customer")] == jobs.sales_unknown_customers(spark, tiny_dir).count()
    silver = {(r.table_name, r.check_name): r.violations for r in jobs.audit_silver(spark, tiny_dir).collect()}
    assert silver[("crm_sales_details", "distinct_bad_triples")] == jobs.silver_measure_violations(spark, tiny_dir).count()
    assert silver[("crm_cust_info", "join_fanout")] == jobs.customer_join_fanout(spark, tiny_dir).count()
