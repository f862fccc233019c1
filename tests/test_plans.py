"""Plan shapes that matter at scale: no Python UDFs, no needless shuffles, pushed filters."""

from __future__ import annotations

import datetime as dt

from layercake import jobs
from layercake.plans import silver as SV
from layercake.sources.tables import read_bronze
from tests.plans import plan_text

AS_OF = dt.datetime(2025, 1, 1)


def test_projection_only_silver_models_do_not_shuffle(spark, tiny_dir):
    bronze = read_bronze(spark, tiny_dir)
    for table in ("crm_sales_details", "erp_cust_az12", "erp_loc_a101", "erp_px_cat_g1v2"):
        plan = plan_text(SV.MODELS[table](bronze[table], AS_OF))
        assert "Exchange" not in plan, table
        assert "WholeStageCodegen" in plan or "*(" in plan or "codegen id" in plan, table


def test_no_python_udfs_in_queries(spark, tiny_dir):
    for job in (jobs.sales_by_country_category, jobs.product_performance, jobs.customer_order_summary,
                jobs.invalid_sales_dates, jobs.csv_rejects, jobs.approx_column_profile):
        plan = plan_text(job(spark, tiny_dir))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, job.__name__


def test_check_prunes_columns_and_pushes_filters(spark, tiny_dir):
    plan = plan_text(jobs.negative_or_null_costs(spark, tiny_dir))
    assert "ReadSchema: struct<prd_id:bigint,prd_key:string,prd_cost:int>" in plan
    plan = plan_text(jobs.product_date_order_violations(spark, tiny_dir))
    assert "PushedFilters: [IsNotNull(prd_start_dt), IsNotNull(prd_end_dt)]" in plan


def test_newest_record_is_limited_before_the_shuffle(spark, tiny_dir):
    customers = read_bronze(spark, tiny_dir, ["crm_cust_info"])["crm_cust_info"]
    plan = plan_text(SV.silver_customers(customers, AS_OF))
    assert "WindowGroupLimit" in plan
    assert plan.index("WindowGroupLimit") < plan.rindex("Exchange") or plan.count("WindowGroupLimit") >= 2
