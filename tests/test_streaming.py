"""Streaming ingest: exactly-once across restarts, late lines counted on their own day.

All landed files here are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid

from layercake.sources.store import Warehouse
from layercake.streaming import sales as ST

AS_OF = dt.datetime(2025, 1, 1)
SALES = "inbox/f/{day}/source_crm/sales_details.csv"
HEADER = "sls_ord_num,sls_prd_key,sls_cust_id,sls_order_dt,sls_ship_dt,sls_due_dt,sls_sales,sls_quantity,sls_price\r"


def _land(spark, landing, index, day, body):
    name = SALES.format(day=day)
    landed = dt.datetime.fromisoformat(day)
    rows = [(name, landed, 1, HEADER)] + [(name, landed, i + 2, line + "\r") for i, line in enumerate(body)]
    df = spark.createDataFrame(rows, ST.LANDED_SCHEMA).coalesce(1)
    df.write.parquet(f"{landing}/batch={index:04d}")


def test_restart_neither_loses_nor_repeats(spark):
    run = tempfile.mkdtemp(prefix="stream-")
    landing, out, rejects, ckpt = f"{run}/landing", f"{run}/silver", f"{run}/rejects", f"{run}/ckpt"
    _land(spark, landing, 0, "2024-12-24", ["SO1,P-1,1,20241223,20241230,20250104,20,2,10",
                                            "SO2,P-2,2,20241224,20241231,20250105,10,1,10"])
    _land(spark, landing, 1, "2024-12-25", ["SO3,P-1,3,20241225,20250101,20250106,0,2,10",
                                            "SO4,P-1,oops,20241225,20250101,20250106,5,1,5"])
    for q in ST.start_sales_extract(spark, landing, out, rejects, f"{ckpt}/extract", AS_OF):
        q.awaitTermination()
    totals_wh = Warehouse(spark, f"t{uuid.uuid4().hex}_")
    ST.start_daily_totals(spark, landing, totals_wh, f"{ckpt}/totals", AS_OF).awaitTermination()
    assert spark.read.parquet(out).count() == 3

    # A later file with a line for an order placed months earlier (late) and a repeat run.
    _land(spark, landing, 2, "2024-12-26", ["SO0,P-9,9,20240901,20240905,20240910,30,3,10",
                                            "SO5,P-1,1,20241223,20241230,20250104,10,1,10"])
    for _ in range(2):
        for q in ST.start_sales_extract(spark, landing, out, rejects, f"{ckpt}/extract", AS_OF):
            q.awaitTermination()
        ST.start_daily_totals(spark, landing, totals_wh, f"{ckpt}/totals", AS_OF).awaitTermination()

    silver = spark.read.parquet(out)
    assert silver.count() == 5
    assert silver.select("file_name", "line_no").distinct().count() == 5
    assert {r.sls_ord_num: r.sls_sales for r in silver.collect()}["SO3"] == 20  # repaired like batch
    assert [(r.line_no, r.reason) for r in spark.read.parquet(rejects).collect()] == [(3, "bad_value")]
    totals = {r.order_date: (r.lines, r.quantity, r.sales_amount) for r in totals_wh.table("gold", "daily_sales_totals").collect()}
    assert totals == {
        dt.date(2024, 9, 1): (1, 3, 30),
        dt.date(2024, 12, 23): (2, 3, 30),
        dt.date(2024, 12, 24): (1, 1, 10),
        dt.date(2024, 12, 25): (1, 2, 20),
    }
