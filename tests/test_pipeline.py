"""Warehouse steps: full refresh, rerun equality, failure safety, publication and merge."""

from __future__ import annotations

import datetime as dt
import os
import random
import uuid

import pytest
from pyspark.sql import functions as F

from layercake import jobs
from layercake import schemas as S
from layercake.plans import pipeline as PL
from layercake.plans import silver as SV
from layercake.sources.store import Warehouse
from layercake.sources.tables import read_bronze
from tests.oracle import assert_same_rows

AS_OF = dt.datetime(2025, 1, 1)


def _warehouse(spark):
    return Warehouse(spark, f"t{uuid.uuid4().hex}_")


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_bronze_load_is_repeatable(spark, tiny_dir):
    wh = _warehouse(spark)
    lines = jobs.landed_lines(spark, tiny_dir)
    first = {r.table_name: (r.rows_loaded, r.rows_rejected) for r in PL.load_bronze(spark, lines, wh).collect()}
    tables_1 = {t: _rows(df) for t, df in wh.snapshot("bronze").items() if t in S.BRONZE}
    PL.load_bronze(spark, lines, wh)
    tables_2 = {t: _rows(df) for t, df in wh.snapshot("bronze").items() if t in S.BRONZE}
    assert tables_1 == tables_2
    assert set(first) == set(S.BRONZE)
    assert {t: len(rows) for t, rows in tables_1.items()} == {t: n for t, (n, _) in first.items()}
    quarantine = wh.table("bronze", PL.QUARANTINE)
    assert quarantine.count() == sum(r for _, r in first.values())


def test_silver_load_matches_models_and_expected_sql(spark, tiny_dir):
    wh = _warehouse(spark)
    report = PL.load_silver(spark, wh, AS_OF, read_bronze(spark, tiny_dir))
    counts = {r.table_name: r.rows_written for r in report.collect()}
    stored = wh.snapshot("silver")
    assert counts == {t: df.count() for t, df in stored.items()}
    assert_same_rows(stored["crm_cust_info"], SV.SILVER_CUSTOMERS_SQL, tiny_dir, columns=True)
    assert_same_rows(stored["crm_sales_details"], SV.SILVER_SALES_SQL, tiny_dir, columns=True)


def test_failed_refresh_keeps_previous_tables(spark, tiny_dir):
    wh = _warehouse(spark)
    bronze = read_bronze(spark, tiny_dir)
    PL.load_silver(spark, wh, AS_OF, bronze)
    before, lines = wh.current("silver"), wh.table("silver", "crm_sales_details").count()
    broken = dict(bronze)
    # Made-up failure: the sales table fails while being written.
    broken["crm_sales_details"] = bronze["crm_sales_details"].withColumn(
        "sls_sales", F.raise_error(F.lit("simulated failure")).cast("int")
    )
    with pytest.raises(PL.LoadError) as err:
        PL.load_silver(spark, wh, AS_OF, broken)
    assert err.value.table == "crm_sales_details"
    assert [t.table for t in err.value.report] == ["crm_cust_info", "crm_prd_info"]
    assert wh.current("silver") == before
    assert wh.table("silver", "crm_sales_details").count() == lines
    PL.load_silver(spark, wh, AS_OF, bronze)  # the next run completes normally
    assert wh.current("silver") != before


def test_publish_gold_registers_one_load(spark, tiny_dir):
    wh = _warehouse(spark)
    PL.load_silver(spark, wh, AS_OF, read_bronze(spark, tiny_dir))
    report = {r.relation: r.rows for r in PL.publish_gold(spark, wh).collect()}
    assert set(report) == {"dim_customers", "dim_products", "fact_sales"}
    fact, products = wh.name("gold", "fact_sales"), wh.name("gold", "dim_products")
    assert spark.sql(f"SELECT * FROM {fact} f LEFT ANTI JOIN {products} p ON f.product_key = p.product_key WHERE f.product_key IS NOT NULL").count() == 0
    assert spark.sql(f"SELECT count(*) FROM {fact}").first()[0] == report["fact_sales"]


def test_dimensions_are_stored_once_per_load(spark, tiny_dir, monkeypatch):
    from layercake.plans import gold as G

    spark.conf.set("spark.layercake.warehouse.prefix", f"t{uuid.uuid4().hex}_")
    try:
        first = jobs.dim_customers(spark, tiny_dir)
        monkeypatch.setattr(G, "dim_customers", None)  # building another one would fail
        monkeypatch.setattr(G, "dim_products", None)
        assert jobs.fact_sales(spark, tiny_dir).count() > 0
        assert jobs.sales_by_country_category(spark, tiny_dir).count() > 0
        assert _rows(jobs.published_star(spark).dim_customers) == _rows(first)
    finally:
        spark.conf.unset("spark.layercake.warehouse.prefix")


def test_customer_merge_equals_cleansing_the_union(spark, tiny_dir):
    wh, bronze = _warehouse(spark), read_bronze(spark, tiny_dir)
    PL.start_warehouse(wh, bronze)
    for _ in range(2):
        assert_same_rows(PL.upsert_customers(wh, jobs.landed_lines(spark, tiny_dir), AS_OF), PL.UPSERT_CUSTOMERS_SQL, tiny_dir)
    # The delivered customers are part of bronze, so later loads keep them.
    PL.load_silver(spark, wh, AS_OF)
    assert_same_rows(wh.table("silver", "crm_cust_info"), PL.UPSERT_CUSTOMERS_SQL, tiny_dir)


def test_audit_layer_over_stored_tables(spark, tiny_dir):
    wh = _warehouse(spark)
    PL.load_bronze(spark, jobs.landed_lines(spark, tiny_dir), wh)
    PL.load_silver(spark, wh, AS_OF)
    PL.publish_gold(spark, wh)
    for layer in ("bronze", "silver", "gold"):
        report = PL.audit_layer(spark, wh, layer, AS_OF)
        assert report.columns == ["table_name", "check_name", "violations"]
        assert report.count() > 0
    gold = {r.check_name: r.violations for r in PL.audit_layer(spark, wh, "gold", AS_OF).collect()}
    assert gold["duplicate_customer_key"] == 0 and gold["duplicate_product_key"] == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_a_delivery_equals_its_expected_sql(spark, tiny_dir, folder):
    path, wh = os.path.join(os.path.dirname(tiny_dir), folder), _warehouse(spark)
    PL.start_warehouse(wh, read_bronze(spark, path))
    assert_same_rows(PL.apply_delivery(spark, jobs.landed_lines(spark, path), wh, AS_OF), PL.APPLY_DELIVERY_SQL, path)


def _made_up_delivery(spark):
    """A small warehouse and six files for it: a customer and a product that come after their
    orders, lookups that later files change, rejected lines, repeated lines, NULL keys."""
    bronze = {
        "crm_cust_info": [(1, "CU1", "Ann", "A", "M", "F", dt.date(2024, 1, 1))],
        "crm_prd_info": [(1, "AA-BB-P1", "one", 5, "R ", dt.date(2024, 1, 1), None)],
        "crm_sales_details": [("SO1", "P1", 1, 20240105, 20240106, 20240107, 10, 1, 10)] * 2,
        "erp_cust_az12": [("NASCU1", dt.date(1990, 1, 1), "F"), ("NASCU1", dt.date(1991, 1, 1), "F"), (None, None, "M")],
        "erp_loc_a101": [("CU-1", "DE"), ("CU-9", "US")],
        "erp_px_cat_g1v2": [("AA_BB", "Bikes", "Road", "Yes")],
    }
    files = {
        "a/sales_details.csv": (1, ["SO2,P2,2,20240201,20240202,20240203,20,1,20", "SO2,P2,2,20240201,20240202,20240203,20,1,20", "SO3,P1,x,,,,1,1,1"]),
        "b/CUST_AZ12.csv": (2, ["CU1,1992-02-02,M", "CU2,1980-01-01,F", ",1970-01-01,F"]),
        "c/cust_info.csv": (3, ["2,CU2,Bob,B,S,M,2024-02-01", "1,CU1,Ann,Newer,M,F,2024-03-01", "bad line"]),
        "d/prd_info.csv": (3, ["2,AA-BB-P2,two,7,M,2024-01-01,"]),
        "e/CUST_AZ12.csv": (4, ["nascu1 ,1993-03-03,M"]),
        "f/LOC_A101.csv": (4, ["CU1,France", "C-U-1,France", "CU-2,US"]),
    }
    lines = {name: [(name, AS_OF.replace(day=day), n, text) for n, text in enumerate(["header", *rows, ""], 1)] for name, (day, rows) in files.items()}
    return {t: spark.createDataFrame(rows, S.BRONZE[t]) for t, rows in bronze.items()}, lines


def test_deliveries_in_any_order_split_or_repeated_end_the_same(spark):
    bronze, files = _made_up_delivery(spark)
    landed = lambda rows: spark.createDataFrame(rows, jobs.LANDED_LINES)
    everything = [line for rows in files.values() for line in rows]
    rng, results = random.Random(2), []
    names = sorted(files)
    rng.shuffle(names)
    halves = [everything[::2], everything[1::2]]
    for runs in ([everything], [files[n] for n in names], [*halves, everything]):
        wh = _warehouse(spark)
        PL.start_warehouse(wh, bronze)
        for rows in runs:
            PL.apply_delivery(spark, landed(rows), wh, AS_OF)
        results.append({f"{layer}.{t}": _rows(df) for layer in ("bronze", "silver", "gold") for t, df in wh.snapshot(layer).items() if t != PL.FILES})
    assert results[0] == results[1] == results[2]
    found = results[0]
    assert len(found["bronze.crm_sales_details"]) == 4 and len(found["bronze.csv_rejects"]) == 2
    # Each key's rows are those of the latest file naming it; NULL keys all stay.
    assert found["bronze.erp_cust_az12"] == sorted(
        [("nascu1 ", dt.date(1993, 3, 3), "M"), ("CU2", dt.date(1980, 1, 1), "F"), (None, None, "M"), (None, dt.date(1970, 1, 1), "F")], key=repr)
    assert found["bronze.erp_loc_a101"] == sorted([("CU1", "France"), ("C-U-1", "France"), ("CU-2", "US"), ("CU-9", "US")], key=repr)
    assert all(r[1] is not None and r[2] is not None for r in found["gold.fact_sales"])


def test_a_stopped_delivery_is_completed_by_the_next_run(spark, monkeypatch):
    bronze, files = _made_up_delivery(spark)
    lines = spark.createDataFrame([line for rows in files.values() for line in rows], jobs.LANDED_LINES)
    wh, write = _warehouse(spark), Warehouse.write
    PL.start_warehouse(wh, bronze)

    def failing(self, layer, table, *args):
        if table == "erp_cust_az12":
            raise OSError("simulated failure")
        return write(self, layer, table, *args)

    monkeypatch.setattr(Warehouse, "write", failing)
    with pytest.raises(OSError, match="simulated failure"):
        PL.apply_delivery(spark, lines, wh, AS_OF)
    monkeypatch.undo()
    PL.apply_delivery(spark, lines, wh, AS_OF)
    assert [wh.table("bronze", t).count() for t in ("crm_cust_info", "crm_prd_info", "crm_sales_details", "csv_rejects")] == [3, 2, 4, 2]


def test_durations_are_real_and_nested(spark, tiny_dir):
    before = dt.datetime.now()
    report = PL.load_durations(spark, jobs.landed_lines(spark, tiny_dir), _warehouse(spark), AS_OF).collect()
    by_name = {(r.layer, r.table_name): r for r in report}
    assert len(by_name) == len(report) == 14
    for r in report:
        whole = by_name[r.layer, "total"]
        assert before - dt.timedelta(seconds=1) <= whole.started_at <= r.started_at <= r.finished_at <= whole.finished_at
        assert abs((r.finished_at - r.started_at).total_seconds() - r.seconds) < 1
    assert by_name["silver", "total"].started_at >= by_name["bronze", "total"].finished_at
    assert by_name["silver", "total"].rows == sum(r.rows for r in report if r.layer == "silver" and r.table_name != "total") > 0


def test_reports_run_on_the_published_star(spark, tiny_dir):
    from layercake.plans import analytics as A

    wh = jobs.warehouse(spark)
    PL.load_silver(spark, wh, AS_OF, read_bronze(spark, tiny_dir))
    PL.publish_gold(spark, wh)
    published = A.sales_by_country_category(jobs.published_star(spark))
    rebuilt = jobs.sales_by_country_category(spark, tiny_dir)
    assert _rows(published) == _rows(rebuilt)
