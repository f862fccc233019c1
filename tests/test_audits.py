"""Audit suites count planted violations, in one scan for all rules on single rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from layercake import schemas as S
from layercake.operators.quality import sorted_report
from layercake.plans import audits

DAY = dt.date(2024, 1, 1)


def test_silver_audit_counts_wrong_labels_and_sorts_its_report(spark):
    rows = {
        "crm_cust_info": [(1, "K1", "Ann", " B", "Married", "f", DAY), (2, "K2", "Bob", "B", None, "X", DAY), (2, "K2", "Bob", "B", "n/a", "Male", DAY)],
        "crm_prd_info": [(1, "AA_BB", "P", "one", 5, "R", DAY, None)],
        "crm_sales_details": [],
        "erp_cust_az12": [("K1", DAY, "Female")],
        "erp_loc_a101": [("K1", "n/a")],
        "erp_px_cat_g1v2": [],
    }
    stamped = {t: [(*r, dt.datetime(2025, 1, 1)) for r in own] for t, own in rows.items()}
    silver = {t: spark.createDataFrame(own, S.SILVER[t]) for t, own in stamped.items()}
    found = [tuple(r) for r in audits.audit_silver(silver, dt.datetime(2025, 1, 1)).collect()]
    assert found == sorted(found)
    counts = {(t, c): n for t, c, n in found}
    assert counts["crm_cust_info", "wrong_labels"] == 3  # 'f', NULL and 'X'
    assert counts["crm_prd_info", "wrong_labels"] == 1
    assert counts["erp_cust_az12", "wrong_labels"] == 0
    assert counts["crm_cust_info", "id_violations"] == 1 and counts["crm_cust_info", "untrimmed_names"] == 1
    assert counts["crm_sales_details", "breaks_amount_rule"] == 0  # listed although the table is empty
    assert counts["erp_loc_a101", "blank_country"] == 1


def test_long_values_are_counted_beside_the_row_rules(spark):
    long = "x" * (S.TEXT_LIMIT + 1)
    df = spark.createDataFrame([(long, long), ("a", None), (long, "b")], S.BRONZE["erp_loc_a101"])
    found = audits.row_rules(df, "t", {"long": audits.overlong_cells("erp_loc_a101"), "blank": F.col("cntry").isNull()})
    assert {r.check_name: r.violations for r in found.collect()} == {"long": 3, "blank": 1}


def test_reports_sort_by_every_column_with_nulls_first(spark):
    df = spark.createDataFrame([(2, "b"), (1, None), (None, "z"), (1, "a")], "n int, t string").repartition(3)
    assert [tuple(r) for r in sorted_report(df, ["n", "t"]).collect()] == [(None, "z"), (1, None), (1, "a"), (2, "b")]
