"""Demand forecasts use earlier sales only and beat last year's figures."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from layercake import jobs
from layercake.plans import demand
from layercake.plans.silver import silver_sales
from layercake.sources.tables import read_table
from tests.conftest import data_dir

FROM = dt.date(2024, 9, 1)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_forecasts_beat_last_year(spark, folder):
    path = os.path.join(data_dir(), folder)
    found = jobs.forecast_product_demand(spark, path, FROM).toPandas()
    assert len(found) and not found.duplicated(["product_number", "month"]).any() and (found.forecast_units >= 0).all()
    sales = silver_sales(read_table(spark, path, "crm_sales_details"), dt.datetime(2025, 1, 1)).where("sls_quantity > 0")
    year_ago = sales.groupBy(F.upper(F.rtrim("sls_prd_key")).alias("product_number"), F.add_months(F.trunc("sls_order_dt", "month"), 12).alias("month")).agg(
        F.sum("sls_quantity").alias("last_year")).toPandas()
    both = found.merge(year_ago, how="left", on=["product_number", "month"]).fillna({"last_year": 0})
    assert (both.forecast_units - both.actual_units).abs().sum() <= 0.9 * (both.last_year - both.actual_units).abs().sum()


def test_later_sales_change_no_forecast(spark):
    rows = [("p1 ", dt.date(2024, m, 5), m) for m in range(1, 9)] + [("P1", dt.date(2023, 9, 30), 2), ("old", dt.date(2023, 8, 31), 9)]
    rows += [("P2", dt.date(2024, 8, 31), 1), (None, FROM, 5), ("P2", None, 5), ("P2", FROM, -1), ("P2", FROM, None)]
    sales = lambda more: spark.createDataFrame(rows + more, "sls_prd_key string, sls_order_dt date, sls_quantity int")
    before, after = (
        {(r.product_number, r.month): (r.forecast_units, r.actual_units) for r in demand.forecast_product_demand(sales(more), FROM).collect()}
        for more in ([], [("P1", dt.date(2024, 10, 1), 50), ("P1", dt.date(2024, 10, 31), 50), ("new", FROM, 3)]))
    assert before.keys() == after.keys() == {(p, dt.date(2024, m, 1)) for p in ("P1", "P2") for m in (9, 10, 11)}
    assert {k: v[0] for k, v in before.items()} == {k: v[0] for k, v in after.items()}
    assert after["P1", dt.date(2024, 10, 1)][1] == 100 and sum(n for _, n in before.values()) == 0
    assert demand.forecast_product_demand(sales([]).limit(0), FROM).count() == 0
