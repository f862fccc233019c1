"""Extract files read straight from storage (files made up here)."""

from __future__ import annotations

import os
import tempfile
import uuid

from layercake.plans import pipeline as PL
from layercake.sources.csv import extract_lines
from layercake.sources.store import Warehouse


def _write(folder, name, text):
    os.makedirs(os.path.dirname(os.path.join(folder, name)) or folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", newline="") as f:
        f.write(text)


def test_lines_keep_their_numbers_over_splits(spark):
    folder = tempfile.mkdtemp(prefix="extract-")
    lines = [f"line {i}" + "x" * (i % 50) for i in range(1, 4000)]
    _write(folder, "a.csv", "\n".join(lines) + "\n")
    _write(folder, "b.csv", "one\rstill one\r\n   \n\nfour")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        found = extract_lines(spark, folder).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    by_file = {n: {r.line_no: r.line for r in found if r.file_name.endswith(n)} for n in ("a.csv", "b.csv")}
    assert by_file["a.csv"] == dict(enumerate(lines, 1))
    assert by_file["b.csv"] == {1: "one\rstill one\r", 2: "   ", 3: "", 4: "four"}


def test_every_file_of_a_table_loads_and_refused_lines_keep_their_place(spark):
    folder = tempfile.mkdtemp(prefix="extracts-")
    _write(folder, "d1/LOC_A101.csv", "CID,CNTRY\r\nAW-00011000,Australia\r\n   \r\n")
    _write(folder, "d2/loc_a101.csv", "CID,CNTRY\r\nAW-00011001,US\r\nAW-1,a\rb\r\n")
    _write(folder, "d2/prd_info.csv", "a,b,c,d,e,f,g\n1,K,\"Frame, red\",12,R,2003-07-01,\n2,K,N,10\r,R,2003-07-01,\n3,K,N,1,R,2003-07-01,2004-02-01\r\r\n")
    _write(folder, "d2/notes.csv", "header\nsomething\n")
    wh = Warehouse(spark, f"t{uuid.uuid4().hex}_")
    report = {r.table_name: (r.rows_loaded, r.rows_rejected) for r in PL.load_bronze_files(spark, [f"{folder}/d1", f"{folder}/d2"], wh).collect()}
    assert report["erp_loc_a101"] == (3, 1)
    assert report["crm_prd_info"] == (0, 3)
    assert report["crm_sales_details"] == (0, 0)
    refused = sorted((r.file_name.rsplit("/", 1)[-1], r.line_no, r.reason) for r in wh.table("bronze", PL.QUARANTINE).collect())
    assert refused == [("LOC_A101.csv", 3, "field_count"), ("notes.csv", 2, "unknown_file"),
                       ("prd_info.csv", 2, "field_count"), ("prd_info.csv", 3, "bad_value"), ("prd_info.csv", 4, "bad_value")]
