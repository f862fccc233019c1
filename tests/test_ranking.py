"""Gapless keys and distributed ranks agree with Spark's single-partition windows."""

from __future__ import annotations

import datetime as dt
import os
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from layercake.operators import dimensional
from layercake.operators.dimensional import assign_surrogate_keys
from layercake.operators.ranking import rank_desc, top_k_with_ties
from layercake.plans.silver import VERSION_TIEBREAK
from tests.plans import plan_text


def _rows(n, seed=7):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        a = rnd.choice([None, 1, 2, 3])  # few values and NULLs: many ties on the first key
        b = rnd.choice([None, "x", "y", "z", "w"])
        out.append((a, b, i))
    return out


def test_surrogate_keys_match_global_window(spark):
    df = spark.createDataFrame(_rows(3000), "a int, b string, i int").repartition(7)
    keyed = assign_surrogate_keys(df, ["a", "b", "i"], "k")
    w = Window.orderBy(F.asc_nulls_first("a"), F.asc_nulls_first("b"), F.asc_nulls_first("i"))
    expected = {r.i: r.k for r in df.select("i", F.row_number().over(w).alias("k")).collect()}
    got = {r.i: r.k for r in keyed.select("i", "k").collect()}
    assert got == expected
    assert sorted(got.values()) == list(range(1, 3001))


def test_surrogate_keys_plan_has_no_single_partition_exchange(spark):
    df = spark.createDataFrame(_rows(200), "a int, b string, i int")
    keyed = assign_surrogate_keys(df, ["a", "b", "i"], "k")
    assert "SinglePartition" not in plan_text(keyed)


def test_rank_desc_matches_window_rank(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice(["c1", "c2", None]), rnd.choice([None, 5, 10, 10, 20, 30, rnd.randint(0, 1000)]), i)
            for i in range(2000)]
    df = spark.createDataFrame(rows, "g string, v bigint, i int").repartition(5)
    got = {r.i: r.rk for r in rank_desc(df, "v", ["g"], "rk", ranges=8).collect()}
    w = Window.partitionBy("g").orderBy(F.desc_nulls_last("v"))
    expected = {r.i: r.rk for r in df.select("i", F.rank().over(w).alias("rk")).collect()}
    assert got == expected


def test_top_k_keeps_ties(spark):
    rows = [(i, v) for i, v in enumerate([50, 40, 40, 30, 30, 30, 20, 10])]
    df = spark.createDataFrame(rows, "i int, v bigint")
    got = sorted((r.i, r.rank) for r in top_k_with_ties(df, "v", 4).collect())
    assert got == [(0, 1), (1, 2), (2, 2), (3, 4), (4, 4), (5, 4)]


def test_identical_rows_spread_over_partitions(spark):
    # Made-up data: a third of the rows are copies of one row.
    rows = [(1, "same")] * 3000 + [(i, f"v{i}") for i in range(6000)]
    df = spark.createDataFrame(rows, "a int, b string").repartition(6)
    # Keep the sort's partitions as planned; at this size adaptive execution would merge them.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        keyed = assign_surrogate_keys(df, ["a", "b"], "k")
        assert sorted(r.k for r in keyed.select("k").collect()) == list(range(1, 9001))
        per_partition = keyed.groupBy(F.spark_partition_id().alias("p")).count().collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert max(r["count"] for r in per_partition) < 3000


def _by_window(df, keys, start, tiebreak):
    """The rule as one window over each whole key."""
    order = [F.asc_nulls_first(c) for c in (start, *tiebreak)]
    return df.withColumn("e", F.date_sub(F.lead(start).over(Window.partitionBy(*keys).orderBy(*order)), 1))


def test_validity_rebuild_matches_window(spark, monkeypatch):
    monkeypatch.setattr(dimensional, "COPIES", 7)
    rnd = random.Random(11)
    # Made-up versions: few keys (one dominant), few start dates, NULLs and exact copies.
    rows = []
    for i in range(1500):
        key = rnd.choice(["HOT"] * 6 + ["A", "B", None])
        start = rnd.choice([None, dt.date(2020, 1, 1), dt.date(2020, 1, 1), dt.date(2021, 6, 1), dt.date(2022, 3, 5)])
        rows.append((key, start, rnd.choice([None, 1, 2, 3]), rnd.choice(["x", "y", None])))
    rows += rows[:200]
    df = spark.createDataFrame(rows, "k string, s date, id int, nm string").repartition(5)
    got = dimensional.derive_validity(df, ["k"], "s", ["id", "nm"], "e")
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, _by_window(df, ["k"], "s", ["id", "nm"]).collect()), key=repr)


def test_validity_rebuild_on_products(spark, tiny_dir):
    for folder in (tiny_dir, os.path.join(os.path.dirname(tiny_dir), "odd")):
        products = spark.read.parquet(os.path.join(folder, "crm_prd_info.parquet"))
        a = _by_window(products, ["prd_key"], "prd_start_dt", VERSION_TIEBREAK)
        b = dimensional.derive_validity(products, ["prd_key"], "prd_start_dt", VERSION_TIEBREAK, "e")
        assert sorted(map(tuple, a.collect()), key=repr) == sorted(map(tuple, b.collect()), key=repr)
