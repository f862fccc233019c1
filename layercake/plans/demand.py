"""Demand forecasts per product, for purchasing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layercake import functions as fx

#: Months that are forecast.
AHEAD = 3
#: Months of sales that a forecast looks back on.
BACK = 12


def _rules(past: Column) -> dict[str, Column]:
    """Forecasts of one month from the ``BACK`` months before the first forecast one, latest last."""
    mean = lambda n: F.aggregate(F.slice(past, BACK - n + 1, n), F.lit(0.0), lambda a, x: a + x) / n
    middle = F.array_sort(past)
    return {
        "mean of 3 months": mean(3), "mean of 6 months": mean(6), "mean of 12 months": mean(12),
        "median of 12 months": (middle[BACK // 2 - 1] + middle[BACK // 2]) / 2.0,
        "half of the mean and half of the median": (mean(12) + (middle[BACK // 2 - 1] + middle[BACK // 2]) / 2.0) / 2,
    }


def forecast_product_demand(sales: DataFrame, from_month: dt.date) -> DataFrame:
    """Units of each product in ``from_month`` and the two months after it, as forecast and as sold.

    Products with units in the twelve months before are forecast. Several simple rules are tried on the
    last three months before ``from_month``, as if those were still to come; the rule with the
    smallest total error there makes the forecast. So only earlier sales decide it.

    Lines without product or order date, or with a quantity below 1, are left out. ``sales`` are cleansed
    lines. Sales are summed once, to one row for each product with its units by month.
    """
    first = from_month.replace(day=1)
    # Months are counted from the earliest that the trial looks back on.
    nth = (F.year("sls_order_dt") - first.year) * 12 + F.month("sls_order_dt") - first.month + BACK + AHEAD
    months = BACK + 2 * AHEAD
    lines = sales.select(fx.match_key("sls_prd_key").alias("product_number"), nth.alias("nth"), F.col("sls_quantity").cast("bigint").alias("units")).where(
        f"product_number IS NOT NULL AND units >= 1 AND nth >= 0 AND nth < {months}")
    by_month = F.array(*[F.coalesce(F.sum(F.when(F.col("nth") == i, F.col("units"))), F.lit(0)) for i in range(months)])
    products = lines.groupBy("product_number").agg(by_month.alias("units"))
    sold = lambda past: F.exists(past, lambda x: x > 0)

    before = F.slice("units", 1, BACK)
    error = lambda rule: F.aggregate(F.slice("units", BACK + 1, AHEAD), F.lit(0.0), lambda a, x: a + F.abs(x - rule))
    tried = products.where(sold(before)).agg(*[F.sum(error(rule)).alias(name) for name, rule in _rules(before).items()]).first().asDict()
    best = min(tried, key=lambda name: tried[name] or 0.0)

    past = F.slice("units", AHEAD + 1, BACK)
    dates = F.array(*[F.add_months(F.lit(first), i) for i in range(AHEAD)])
    return products.where(sold(past)).select(
        "product_number", _rules(past)[best].alias("forecast_units"), F.explode(F.arrays_zip(dates.alias("month"), F.slice("units", BACK + AHEAD + 1, AHEAD).alias("actual"))).alias("m")).select(
        "product_number", F.col("m.month").alias("month"), "forecast_units", F.col("m.actual").alias("actual_units"))
