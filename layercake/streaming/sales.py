"""Continuous ingest of landed sales files.

Landed files (rows of ``file_name, landed_at, line_no, line``, one or more Parquet files per landed
extract) arrive in a landing folder. The file stream source takes them in arrival order,
and each line is judged and cleansed with exactly the batch rules:
the bronze load's acceptance test and the silver sales projection. Two file sinks with
their own checkpoints write the cleansed lines and the refused ones; the sinks' commit logs
make every line land exactly once, also when a query is stopped and started again.

Daily totals are a stateful aggregation keyed by order date with no watermark: a line for
an old order, however late it lands, updates its own day. The state holds one row per
order date, a size bounded by the calendar. Each micro-batch writes the full set of totals
as a new version of a store table, so readers always see a complete, consistent set.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from layercake.plans.silver import silver_sales_columns
from layercake.sources import landed as L
from layercake.sources.store import Warehouse

LANDED_SCHEMA = "file_name string, landed_at timestamp, line_no bigint, line string"
SALES_TABLE = "crm_sales_details"


def landed_stream(spark: SparkSession, landing_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Landed lines as a stream, oldest files first; a batch takes all that has landed unless
    ``files_per_trigger`` limits it."""
    reader = spark.readStream.schema(LANDED_SCHEMA).option("latestFirst", "false")
    if files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(landing_dir)


def judged_sales_lines(lines: DataFrame) -> DataFrame:
    """The sales lines of a landed stream with their verdict (``reason`` NULL = accepted)."""
    return L.classify_lines(lines).where(F.col("table_name") == F.lit(SALES_TABLE))


def cleansed_sales(judged: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Accepted sales lines cleansed as silver sales, keyed by file_name and line_no."""
    typed = L.typed_rows(judged, SALES_TABLE, extra=["file_name", "line_no"])
    return typed.select("file_name", "line_no", *silver_sales_columns(as_of))


def start_sales_extract(
    spark: SparkSession,
    landing_dir: str,
    silver_dir: str,
    rejects_dir: str,
    checkpoint_dir: str,
    as_of: dt.datetime,
    available_now: bool = True,
) -> list[StreamingQuery]:
    """Start the ingest: cleansed lines append to ``silver_dir``, refused ones to ``rejects_dir``.

    With ``available_now`` the queries process what has landed and stop; otherwise they keep
    running. Restarting with the same checkpoint folder resumes without loss or repeats.
    """
    judged = judged_sales_lines(landed_stream(spark, landing_dir))
    trigger = {"availableNow": True} if available_now else {"processingTime": "1 minute"}
    accepted = (
        cleansed_sales(judged, as_of).writeStream.format("parquet")
        .option("checkpointLocation", f"{checkpoint_dir}/accepted")
        .outputMode("append").trigger(**trigger).start(silver_dir)
    )
    refused = (
        L.rejected_lines(judged).writeStream.format("parquet")
        .option("checkpointLocation", f"{checkpoint_dir}/rejected")
        .outputMode("append").trigger(**trigger).start(rejects_dir)
    )
    return [accepted, refused]


def daily_totals(cleansed: DataFrame) -> DataFrame:
    """Lines, units and amount per order date (NULL date as one row); sums skip NULLs."""
    return cleansed.groupBy(F.col("sls_order_dt").alias("order_date")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum("sls_quantity"), F.lit(0)).cast("bigint").alias("quantity"),
        F.coalesce(F.sum("sls_sales"), F.lit(0)).cast("bigint").alias("sales_amount"),
    )


def start_daily_totals(
    spark: SparkSession,
    landing_dir: str,
    warehouse: Warehouse,
    checkpoint_dir: str,
    as_of: dt.datetime,
    table: str = "daily_sales_totals",
    available_now: bool = True,
) -> StreamingQuery:
    """Maintain daily totals from the landed sales stream in ``warehouse`` layer ``gold``.

    The aggregation state lives in the checkpoint, so a restart neither loses nor double
    counts lines; every micro-batch publishes the complete totals as a new table version.
    """
    cleansed = cleansed_sales(judged_sales_lines(landed_stream(spark, landing_dir)), as_of)

    def publish(batch: DataFrame, batch_id: int) -> None:
        warehouse.full_refresh("gold", table, batch)

    trigger = {"availableNow": True} if available_now else {"processingTime": "1 minute"}
    return (
        daily_totals(cleansed).writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(publish).trigger(**trigger).start()
    )
