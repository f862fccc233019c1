"""Dimension lookups deal a dominant key's fact rows over many tasks and give the same rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from layercake.operators.dimensional import hot_keys, lookup_surrogate_keys
from layercake.operators.quality import unmatched_keys
from layercake.plans.gold import Star


@pytest.fixture
def shuffled_joins(spark):
    """Joins shuffle both sides, and partitions stay as they are dealt."""
    off = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in off}
    for name, value in off.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def _sales(spark):
    """Nine rows in ten belong to one customer, some to none, the others to 500 customers."""
    customer = F.when(F.col("id") % 10 > 0, 7).when(F.col("id") % 100 > 0, F.col("id") % 500)
    return spark.range(20_000).select("id", customer.cast("long").alias("cust"), F.concat(F.lit("P"), F.col("id") % 1000).alias("product"))


def largest_share(df):
    sizes = [r["count"] for r in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_only_dominant_keys_are_hot(spark):
    assert hot_keys(_sales(spark), [F.col("cust"), F.col("product")]) == [[7], []]
    assert hot_keys(_sales(spark).limit(0), [F.col("cust")]) == [[]]


def test_no_task_holds_all_rows_of_a_dominant_key(spark, shuffled_joins):
    sales = _sales(spark)
    # Customer 7 has two dimension rows, so its sales double; half of the others have none.
    customers = spark.range(0, 250).unionByName(spark.range(7, 8)).select("id", (F.monotonically_increasing_id() + 1).alias("customer_key")).withColumnRenamed("id", "customer_id")
    found = lookup_surrogate_keys(sales, [(customers, F.col("cust"), "customer_id", "customer_key")])
    plain = sales.join(customers, F.col("cust") == F.col("customer_id"), "left").select("id", "cust", "product", "customer_key")
    assert found.columns == plain.columns and found.exceptAll(plain).count() == 0 and plain.exceptAll(found).count() == 0

    assert largest_share(plain) > 0.9 and largest_share(found) < 0.4


def test_lines_of_a_dominant_customer_meet_attributes_in_many_tasks(spark, shuffled_joins):
    fact = _sales(spark).withColumnRenamed("cust", "customer_key")
    customers = spark.range(0, 250).select(F.col("id").alias("customer_key"), F.concat(F.lit("C"), F.col("id") % 9).alias("country"))
    found, plain = Star(customers, None, fact).lines(["country"]), fact.join(customers, "customer_key", "left").select(*fact.columns, "country")
    assert found.columns == plain.columns and found.exceptAll(plain).count() == 0 and plain.exceptAll(found).count() == 0
    assert largest_share(plain) > 0.9 and largest_share(found) < 0.4


def test_rows_of_an_unknown_dominant_key_are_found_in_many_tasks(spark, shuffled_joins):
    sales, customers = _sales(spark), spark.range(8, 250).select(F.when(F.col("id") != 9, F.col("id")).alias("known"))
    found = unmatched_keys(sales, F.col("cust"), customers, F.col("known"))
    unknown = {None, *range(8), 9, *range(250, 500)}
    expected = sorted(r.id for r in sales.collect() if r.cust in unknown)
    assert found.columns == sales.columns and sorted(r.id for r in found.collect()) == expected
    assert largest_share(found) < 0.4
