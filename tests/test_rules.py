"""Edge cases of the cleansing and checking rules, on small rows built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from layercake import functions as fx
from layercake import schemas as S
from layercake.operators import quality
from layercake.operators.dimensional import derive_validity, latest_per_key
from tests.plans import plan_text

# (amount, quantity, price) -> repaired (amount, quantity, price)
MEASURE_CASES = [
    ((40, 2, 20), (40, 2, 20)),
    ((None, 2, 20), (40, 2, 20)),
    ((0, 2, 20), (40, 2, 20)),
    ((-40, 2, 20), (40, 2, 20)),
    ((50, 2, 20), (40, 2, 20)),
    ((40, 2, None), (40, 2, 20)),
    ((41, 2, None), (41, 2, 20)),
    ((-41, 2, None), (None, 2, -20)),
    ((40, 2, -20), (40, 2, 20)),
    ((50, 2, -20), (40, 2, 25)),
    ((None, 2, -20), (40, 2, None)),
    ((40, 2, 0), (0, 2, 20)),
    ((None, 2, None), (None, 2, None)),
    ((40, 0, None), (40, 0, None)),
    ((40, 0, 20), (0, 0, 20)),
    ((40, None, 20), (40, None, 20)),
    ((40, -2, 20), (-40, -2, 20)),
]


def _one(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr).collect()]


def test_code_decoding(spark):
    crm = _one(spark, [" f ", "Male", None, "m"], fx.decode_codes("v", S.CRM_GENDER_CODES))
    assert crm == ["Female", "n/a", "n/a", "Male"]
    erp = _one(spark, ["Male", " female ", "U", " ", None], fx.decode_codes("v", S.ERP_GENDER_CODES))
    assert erp == ["Male", "Female", "n/a", "n/a", "n/a"]


def test_country_standardization(spark):
    got = _one(spark, [" DE", "usa", " ", None, "France ", "Deutschland"], fx.standardize_values("v", S.COUNTRY_ALIASES))
    assert got == ["Germany", "United States", "n/a", "n/a", "France", "Deutschland"]


def test_key_surgery(spark):
    assert _one(spark, ["AA-BB-X-1", "AA-BB", None], fx.category_id("v")) == ["AA_BB", "AA_BB", None]
    assert _one(spark, ["AA-BB-X-1", "AA-BB", None], fx.product_number("v")) == ["X-1", "", None]
    assert _one(spark, ["NASCU1", "NASNAS1", "XNAS1", "nasCU2"], fx.strip_prefix("v", "NAS")) == ["CU1", "NAS1", "XNAS1", "CU2"]
    assert _one(spark, ["C-U-1"], fx.remove_chars("v", "-")) == ["CU1"]


def test_int_dates(spark):
    got = _one(spark, [20240229, 0, 5489, None, 20230229, 20600101, -2024010], fx.parse_int_date("v"), "int")
    assert got == [dt.date(2024, 2, 29), None, None, None, None, dt.date(2060, 1, 1), None]
    flagged = _one(spark, [19000101, 20500101, 20230229, None, 20500102, 5489, -1, 0], fx.invalid_int_date("v"), "int")
    assert flagged == [False, False, False, False, True, True, True, True]


def test_int_dates_are_read_from_the_number(spark):
    ends = [19000228, 19000229, 20000229, 20230430, 20230431, 20231231, 20231232, 20231301, 20230001, 20230100, 99991231, 100000101]
    df = spark.createDataFrame([(v,) for v in ends], "v int").select(fx.parse_int_date("v").alias("d"))
    day = dt.date
    assert [r.d for r in df.collect()] == [day(1900, 2, 28), None, day(2000, 2, 29), day(2023, 4, 30), None, day(2023, 12, 31), None, None, None, None, day(9999, 12, 31), None]
    assert "as string" not in plan_text(df)


def test_future_dates(spark):
    as_of = dt.datetime(2025, 1, 1)
    got = _one(spark, [dt.date(2025, 1, 1), dt.date(1916, 2, 10), dt.date(2025, 1, 2)], fx.null_future_dates("v", as_of), "date")
    assert got == [dt.date(2025, 1, 1), dt.date(1916, 2, 10), None]


def test_prefer_source(spark):
    df = spark.createDataFrame([("Male", "Female"), ("n/a", "Female"), ("n/a", None)], "a string, b string")
    assert [r[0] for r in df.select(fx.prefer_source("a", "b")).collect()] == ["Male", "Female", "n/a"]


def test_untrimmed_counts_spaces_only(spark):
    got = _one(spark, [" a", "a ", "a", None, "a\t"], fx.is_untrimmed("v"))
    assert got == [True, True, False, False, False]


def test_latest_per_key_prefers_dated_rows(spark):
    rows = [(1, "K", "old", None), (1, "K", "new", dt.date(2020, 1, 1)), (2, "B", "x", dt.date(2020, 1, 1)),
            (2, "A", "y", dt.date(2020, 1, 1))]
    df = spark.createDataFrame(rows, "id int, k string, n string, d date").repartition(3)
    got = {r.id: r.n for r in latest_per_key(df, ["id"], "d", ["k", "n"]).collect()}
    assert got == {1: "new", 2: "y"}


def test_validity_rebuild(spark):
    rows = [("K", 1, dt.date(2020, 1, 1)), ("K", 2, dt.date(2020, 3, 1)), ("E", 3, dt.date(2020, 1, 1)),
            ("E", 4, dt.date(2020, 1, 1))]
    df = spark.createDataFrame(rows, "k string, id int, s date")
    got = {r.id: r.e for r in derive_validity(df, ["k"], "s", ["id"], "e").collect()}
    assert got == {1: dt.date(2020, 2, 29), 2: None, 3: dt.date(2019, 12, 31), 4: None}


def test_anti_join_ignores_null_parent(spark):
    child = spark.createDataFrame([(1,), (2,), (None,)], "k int")
    parent = spark.createDataFrame([(1,), (None,)], "k int")
    got = sorted(quality.unmatched_keys(child, F.col("k"), parent, F.col("k")).collect(), key=lambda r: (r.k is None, r.k))
    assert [r.k for r in got] == [2, None]


def test_key_violations_report_lone_null(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (None,)], "k int")
    got = {r.k: r.row_count for r in quality.key_violations(df, ["k"]).collect()}
    assert got == {1: 2, None: 1}




def test_null_aware_anti_join_follows_not_in(spark):
    child = spark.createDataFrame([(1,), (2,), (None,)], "k int")
    k = F.col("k")

    def run(parent_rows):
        parent = spark.createDataFrame([(v,) for v in parent_rows], "k int")
        out = quality.unmatched_keys_null_aware(child, k, parent, k).collect()
        return sorted((r.k for r in out), key=lambda v: (v is None, v))

    assert run([1]) == [2]
    assert run([1, None]) == []
    assert run([]) == [1, 2, None]


def test_join_fanout_and_source_conflicts(spark):
    df = spark.createDataFrame([(1, "Male", "Female"), (1, "Male", None), (2, "n/a", "Female")], "id int, a string, b string")
    assert [(r.id, r.row_count) for r in quality.join_fanout(df, "id").collect()] == [(1, 2)]
    assert quality.source_conflicts(df, "a", "b").count() == 3


def test_versions_as_of_picks_the_valid_version(spark):
    from layercake.plans.analytics import versions_as_of

    versions = spark.createDataFrame([
        ("A", "P-1", 1, 10, dt.date(2020, 1, 1), dt.date(2020, 12, 31)),
        ("A", "P-1", 2, 12, dt.date(2021, 1, 1), None),
        ("B", "p-1 ", 3, 99, dt.date(2020, 6, 1), None),   # same number in another category
    ], "cat_id string, prd_key string, prd_id bigint, prd_cost int, prd_start_dt date, prd_end_dt date")
    pairs = spark.createDataFrame([
        ("A", "P-1", dt.date(2019, 5, 1)), ("A", "P-1", dt.date(2020, 5, 1)), ("A", "P-1", dt.date(2021, 7, 1)),
        ("B", "P-1", dt.date(2021, 7, 1)), ("B", "P-1", dt.date(2021, 7, 1)),
    ], "category_id string, product_number string, order_date date")
    got = {(r.category_id, r.order_date): (r.version_id, r.unit_cost) for r in versions_as_of(pairs, versions).collect()}
    assert got == {("A", dt.date(2020, 5, 1)): (1, 10), ("A", dt.date(2021, 7, 1)): (2, 12), ("B", dt.date(2021, 7, 1)): (3, 99)}
