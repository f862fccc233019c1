"""Warehouse tables: loads are stored apart, published together, and read as of one moment."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from layercake.sources.store import Warehouse, new_load_id


@pytest.fixture
def wh(spark):
    return Warehouse(spark, f"t{uuid.uuid4().hex}_")


def test_a_load_shows_only_when_published(spark, wh):
    assert wh.current("gold") == {} and wh.snapshot("gold") == {}
    with pytest.raises(KeyError):
        wh.table("gold", "a")
    load = new_load_id()
    assert [wh.write("gold", name, spark.range(n), load) for name, n in (("a", 2), ("b", 3))] == [2, 3]
    assert wh.current("gold") == {} and wh.holds("gold", "a", load) and not wh.holds("gold", "a", "other")
    wh.publish("gold", {"a": load, "b": load})
    assert {name: df.count() for name, df in wh.snapshot("gold").items()} == {"a": 2, "b": 3}


def test_failed_write_leaves_the_published_load(spark, wh):
    wh.full_refresh("silver", "t", spark.range(4))
    # Made-up failure while writing the next load.
    broken = spark.range(4).withColumn("id", F.raise_error(F.lit("simulated failure")).cast("bigint"))
    with pytest.raises(Exception, match="simulated failure"):
        wh.full_refresh("silver", "t", broken)
    assert wh.table("silver", "t").count() == 4


def test_tables_published_apart_keep_each_other(spark, wh):
    wh.full_refresh("gold", "a", spark.range(1))
    wh.full_refresh("gold", "b", spark.range(2))
    earlier = wh.snapshot("gold")
    wh.full_refresh("gold", "a", spark.range(3))
    assert {t: df.count() for t, df in wh.snapshot("gold").items()} == {"a": 3, "b": 2}
    assert earlier["a"].count() == 1  # what was read before stays as it was


def test_views_switch_together_for_every_session(spark, wh):
    def load(n):
        load_id = new_load_id()
        for name in ("view_a", "view_b"):
            wh.write("gold", name, spark.range(n).withColumn("_origin", F.lit("file")), load_id)
        return load_id

    def counts():
        return [spark.newSession().table(wh.name("gold", name)).count() for name in ("view_a", "view_b")]

    wh.publish("gold", dict.fromkeys(["view_a", "view_b"], load(2)))
    assert counts() == [2, 2] and spark.table(wh.name("gold", "view_a")).columns == ["id"]
    later = load(3)
    assert counts() == [2, 2]
    wh.publish("gold", dict.fromkeys(["view_a", "view_b"], later))
    assert counts() == [3, 3]


def test_a_view_reads_only_the_current_load(spark, wh):
    for n in range(3):
        wh.full_refresh("gold", "a", spark.range(n + 1))
    assert len(spark.table(wh.name("gold", "a")).inputFiles()) == len(wh.table("gold", "a").inputFiles())
    plan = spark.table(wh.name("gold", "a"))._jdf.queryExecution().executedPlan().toString()
    assert f"= {wh.current('gold')['a']}" in plan  # a constant, so partitions are pruned before the scan
