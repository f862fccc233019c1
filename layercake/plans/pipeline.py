"""Warehouse pipelines: landed files -> bronze -> silver -> published gold star.

Every step stores a new load and makes it current when it is complete (see
:mod:`layercake.sources.store`). A step that stops or fails leaves the published tables as they were, and
running it again completes it. Steps return a small report, one row per table.

Bronze rows remember the file and line they came from, in columns that readers do not see. So a
warehouse grows by deliveries in any order, and lines that are delivered twice are stored once.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from layercake import functions as fx
from layercake import schemas as S
from layercake.operators.cleanse import conform_schema
from layercake.operators.dimensional import latest_group_per_key
from layercake.operators.quality import sorted_report
from layercake.plans import audits as AU
from layercake.plans import gold as G
from layercake.plans import silver as SV
from layercake.sources import landed as L
from layercake.sources.csv import extract_lines
from layercake.sources.store import Warehouse, new_load_id

QUARANTINE = "csv_rejects"
#: Which runs brought lines of which files.
FILES = "delivered_files"
ORIGIN = {"_file_name": "file_name", "_landed_at": "landed_at", "_line_no": "line_no"}

#: Lookup tables hold the current state of their source, so a newer file replaces the rows of its keys.
REPLACED_BY_KEY: dict[str, Callable[[], Column]] = {
    "erp_cust_az12": lambda: fx.match_key(fx.strip_prefix("cid", "NAS")),
    "erp_loc_a101": lambda: fx.match_key(fx.remove_chars("cid", "-")),
    "erp_px_cat_g1v2": lambda: fx.match_key("id"),
}


@dataclass(frozen=True)
class TableLoad:
    """One table's load: its rows, refused lines, and the real times between which it was written."""

    table: str
    rows: int
    rejected: int
    started_at: dt.datetime
    finished_at: dt.datetime


class LoadError(RuntimeError):
    """A load step failed; ``report`` holds the tables loaded before it."""

    def __init__(self, step: str, table: str, report: list[TableLoad], cause: BaseException):
        super().__init__(f"{step} stopped at table {table}: {cause}")
        self.step, self.table, self.report = step, table, report


def _now() -> dt.datetime:
    return dt.datetime.now(dt.UTC)


def _load_tables(step: str, tables: Iterable[str], load: Callable[[str], tuple[int, int]]) -> list[TableLoad]:
    """Load one table after the other; ``load`` returns its rows and refused lines. Stop at the first failure."""
    report: list[TableLoad] = []
    for table in tables:
        started = _now()
        try:
            rows, rejected = load(table)
        except Exception as err:
            raise LoadError(step, table, report, err) from err
        report.append(TableLoad(table, rows, rejected, started, _now()))
    return report


# -- bronze -----------------------------------------------------------------------------------
class _Delivery:
    """Landed lines, judged once and kept by target table and verdict while they are loaded.

    Accepted lines are kept as fields, refused ones as text. Reading one table's lines touches
    only their part of the storage.
    """

    def __init__(self, wh: Warehouse, lines: DataFrame):
        spark, self.name = wh.spark, wh.name("bronze", f"landed_{new_load_id().replace('-', '_')}")
        refused = F.col("reason").isNotNull()
        judged = L.classify_lines(lines).select(
            "file_name", "landed_at", "line_no", F.when(refused, F.col("line")).alias("line"), F.when(~refused, F.col("fields")).alias("fields"), "reason",
            F.coalesce("table_name", F.lit("_unknown")).alias("target"), F.when(refused, "rejected").otherwise("accepted").alias("status"))
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {wh.prefix}bronze")
        judged.write.partitionBy("target", "status").format("parquet").saveAsTable(self.name)
        self.lines = spark.table(self.name)
        # At most seven targets times two verdicts.
        self.counts = {(r.target, r.status): r["count"] for r in self.lines.groupBy("target", "status").count().collect()}

    def __enter__(self) -> _Delivery:
        return self

    def __exit__(self, *_) -> None:
        self.lines.sparkSession.sql(f"DROP TABLE {self.name}")

    def rows(self, table: str) -> DataFrame:
        """Accepted lines of a table as typed rows with their origin."""
        named = self.lines.withColumnRenamed("target", "table_name").withColumnsRenamed({v: k for k, v in ORIGIN.items()})
        return L.typed_rows(named.where("status = 'accepted'"), table, list(ORIGIN)).select(*S.BRONZE[table].names, *ORIGIN)

    def rejects(self) -> DataFrame:
        return L.rejected_lines(self.lines.where("status = 'rejected'"))

    def files(self) -> DataFrame:
        return self.lines.select("file_name").distinct()


def _load_bronze(wh: Warehouse, lines: DataFrame) -> list[TableLoad]:
    load_id = new_load_id()
    with _Delivery(wh, lines) as delivery:
        def load(table: str) -> tuple[int, int]:
            return wh.write("bronze", table, delivery.rows(table), load_id), delivery.counts.get((table, "rejected"), 0)

        report = _load_tables("load_bronze", S.BRONZE, load)
        wh.write("bronze", QUARANTINE, delivery.rejects(), load_id)
        wh.write("bronze", FILES, delivery.files(), load_id)
    wh.publish("bronze", dict.fromkeys([*S.BRONZE, QUARANTINE, FILES], load_id))
    return report


def load_bronze(spark: SparkSession, lines: DataFrame, wh: Warehouse) -> DataFrame:
    """Load a landed delivery into the six bronze tables (full refresh) and the quarantine.

    Returns (table_name, rows_loaded, rows_rejected) for all six tables. On a failing table
    the load stops, nothing is published, and :class:`LoadError` names the table.
    """
    report = [(t.table, t.rows, t.rejected) for t in _load_bronze(wh, lines)]
    return spark.createDataFrame(report, "table_name string, rows_loaded bigint, rows_rejected bigint")


def load_bronze_files(spark: SparkSession, paths: str | list[str], wh: Warehouse) -> DataFrame:
    """:func:`load_bronze` for extract files on storage: files, folders or globs.

    The base name of each file picks its table, and a table may come in any number of files.
    """
    return load_bronze(spark, extract_lines(spark, paths), wh)


def start_warehouse(wh: Warehouse, bronze: dict[str, DataFrame]) -> None:
    """Take over six typed bronze tables as they are. Their rows count as older than any delivery."""
    spark, load_id = wh.spark, new_load_id()
    nowhere = [F.lit(None).cast(t).alias(c) for c, t in zip(ORIGIN, ("string", "timestamp", "bigint"), strict=True)]
    for table, schema in S.BRONZE.items():
        wh.write("bronze", table, bronze[table].select(*schema.names, *nowhere), load_id)
    wh.write("bronze", QUARANTINE, spark.createDataFrame([], "file_name string, line_no bigint, line string, reason string"), load_id)
    wh.write("bronze", FILES, spark.createDataFrame([], "file_name string"), load_id)
    wh.publish("bronze", dict.fromkeys([*S.BRONZE, QUARANTINE, FILES], load_id))


def add_to_bronze(wh: Warehouse, lines: DataFrame, tables: Iterable[str] = tuple(S.BRONZE)) -> None:
    """Add a landed delivery to the loaded bronze tables and the quarantine.

    A line is known by its file's name and its number, and is stored once however often it comes; a
    corrected file needs a new name. Orders, customers and products keep all rows ever received. In
    the lookup tables, the rows of a key are those of the latest file that names it, whichever
    came first. A delivery that stopped half-way is completed by delivering it again.
    """
    run_id, current = new_load_id(), wh.current("bronze")
    with _Delivery(wh, lines) as delivery:
        # Runs that brought lines of these files before: none, unless files are repeated. They are noted
        # before any row is written, so that a stopped run is found as well.
        before = wh.rows("bronze", FILES).join(delivery.files(), "file_name", "left_semi").select("run_id").distinct()
        runs = [r.run_id for r in before.collect()]
        wh.write("bronze", FILES, delivery.files(), current[FILES], run_id)

        def unseen(table: str, rows: DataFrame, file_name: str, line_no: str) -> DataFrame:
            stored = wh.rows("bronze", table).where(F.col("run_id").isin(runs)).select(file_name, line_no)
            return rows.join(stored, [file_name, line_no], "left_anti").select(*rows.columns) if runs else rows

        replaced = {}
        for table in tables:
            rows = unseen(table, delivery.rows(table), "_file_name", "_line_no")
            if table not in REPLACED_BY_KEY:
                wh.write("bronze", table, rows, current[table], run_id)
            elif (table, "accepted") in delivery.counts:
                stored = wh.rows("bronze", table).select(*rows.columns)
                latest = latest_group_per_key(stored.unionByName(rows), REPLACED_BY_KEY[table](), ["_landed_at", "_file_name"])
                wh.write("bronze", table, latest, run_id)
                replaced[table] = run_id
        wh.write("bronze", QUARANTINE, unseen(QUARANTINE, delivery.rejects(), "file_name", "line_no"), current[QUARANTINE], run_id)
    wh.publish("bronze", replaced)


# -- silver and gold --------------------------------------------------------------------------
def _load_silver(wh: Warehouse, as_of: dt.datetime, bronze: dict[str, DataFrame]) -> list[TableLoad]:
    load_id = new_load_id()

    def load(table: str) -> tuple[int, int]:
        return wh.write("silver", table, conform_schema(SV.MODELS[table](bronze[table], as_of), S.SILVER[table], limit=None), load_id), 0

    report = _load_tables("load_silver", SV.MODELS, load)
    wh.publish("silver", dict.fromkeys(SV.MODELS, load_id))
    return report


def load_silver(spark: SparkSession, wh: Warehouse, as_of: dt.datetime, bronze: dict[str, DataFrame] | None = None) -> DataFrame:
    """Refresh the six silver tables from bronze, all stamped with ``as_of``, and publish them together.

    Returns (table_name, rows_written).
    """
    report = _load_silver(wh, as_of, bronze if bronze is not None else wh.snapshot("bronze"))
    return spark.createDataFrame([(t.table, t.rows) for t in report], "table_name string, rows_written bigint")


def stored_dimensions(wh: Warehouse, silver: dict[str, DataFrame], load_id: str) -> tuple[DataFrame, DataFrame]:
    """The customer and product dimensions of a load, numbered and stored the first time they are needed."""
    def stored(name: str, build: Callable[[], DataFrame]) -> DataFrame:
        if not wh.holds("gold", name, load_id):
            wh.write("gold", name, build(), load_id)
        return wh.table("gold", name, load_id)

    return (
        stored("dim_customers", lambda: G.dim_customers(silver["crm_cust_info"], silver["erp_cust_az12"], silver["erp_loc_a101"])),
        stored("dim_products", lambda: G.dim_products(silver["crm_prd_info"], silver["erp_px_cat_g1v2"])))


def publish_gold(spark: SparkSession, wh: Warehouse, silver: dict[str, DataFrame] | None = None, load_id: str | None = None) -> DataFrame:
    """Store both dimensions, build the fact from the stored rows, and publish the three together
    as ``gold.dim_customers``, ``gold.dim_products`` and ``gold.fact_sales``. Returns (relation, rows).

    With the ``load_id`` of a load whose dimensions are stored already, these are used.
    """
    load_id, fact_id = load_id or new_load_id(), new_load_id()
    silver = silver if silver is not None else wh.snapshot("silver")
    customers, products = stored_dimensions(wh, silver, load_id)
    rows = wh.write("gold", "fact_sales", G.fact_sales(silver["crm_sales_details"], customers, products), fact_id)
    wh.publish("gold", {"dim_customers": load_id, "dim_products": load_id, "fact_sales": fact_id})
    return spark.createDataFrame(
        [("dim_customers", customers.count()), ("dim_products", products.count()), ("fact_sales", rows)], "relation string, rows bigint")


# -- whole runs -------------------------------------------------------------------------------
def refresh_warehouse(spark: SparkSession, lines: DataFrame, wh: Warehouse, as_of: dt.datetime) -> DataFrame:
    """Landed delivery -> bronze -> silver -> gold, in that order; (layer, table_name, rows).

    Every layer is published only when complete, so a stopped run leaves the previous tables
    current and the next run starts cleanly.
    """
    rows = [("bronze", t.table, t.rows) for t in _load_bronze(wh, lines)]
    rows += [("silver", t.table, t.rows) for t in _load_silver(wh, as_of, wh.snapshot("bronze"))]
    rows += [("gold", r.relation, r.rows) for r in publish_gold(spark, wh).collect()]
    return spark.createDataFrame(rows, "layer string, table_name string, rows bigint")


def apply_delivery(spark: SparkSession, lines: DataFrame, wh: Warehouse, as_of: dt.datetime) -> DataFrame:
    """Add a landed delivery to the loaded warehouse, bring silver and the star up to date, and
    return the published fact.

    Order lines that came before their customer or product gain their keys here. Deliveries may come
    in any order, in parts and repeatedly; the tables end the same (see :func:`add_to_bronze`).
    """
    add_to_bronze(wh, lines)
    _load_silver(wh, as_of, wh.snapshot("bronze"))
    publish_gold(spark, wh)
    return wh.table("gold", "fact_sales")


def upsert_customers(wh: Warehouse, lines: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Merge the customer records of a landed delivery into the silver customers, and return them.

    The records join the bronze customers, whose newest one counts for each customer. So no later
    load loses them, and a merge that stopped takes effect with the next.
    """
    add_to_bronze(wh, lines.where(L.target_table(F.col("file_name")) == "crm_cust_info"), ["crm_cust_info"])
    return wh.full_refresh("silver", "crm_cust_info", SV.silver_customers(wh.table("bronze", "crm_cust_info"), as_of))


def load_durations(spark: SparkSession, lines: DataFrame, wh: Warehouse, as_of: dt.datetime) -> DataFrame:
    """Load a delivery into bronze and silver, and report when each table's load began and ended.

    One row per layer and table, and one per layer for its whole batch (``total``), in whole seconds. The
    times are real ones, whatever ``as_of`` is.
    """
    report = []
    for layer, load in (("bronze", lambda: _load_bronze(wh, lines)), ("silver", lambda: _load_silver(wh, as_of, wh.snapshot("bronze")))):
        started = _now()
        tables = load()
        whole = TableLoad("total", sum(t.rows for t in tables), 0, started, _now())
        report += [(layer, t.table, t.rows, t.started_at, t.finished_at, int((t.finished_at - t.started_at).total_seconds())) for t in (*tables, whole)]
    return spark.createDataFrame(report, "layer string, table_name string, rows bigint, started_at timestamp, finished_at timestamp, seconds bigint")


def audit_layer(spark: SparkSession, wh: Warehouse, layer: str, as_of: dt.datetime) -> DataFrame:
    """Run one stored layer's audit suite: (table_name, check_name, violations).

    ``bronze`` and ``silver`` audit the current tables of that layer; ``gold`` audits the
    published star (its rows carry ``table_name`` 'star').
    """
    tables = wh.snapshot(layer)
    if layer == "bronze":
        bronze = {t: tables[t] for t in S.BRONZE}
        return AU.audit_bronze(bronze, SV.silver_products(bronze["crm_prd_info"], as_of), as_of)
    if layer == "silver":
        return AU.audit_silver({t: tables[t] for t in S.SILVER}, as_of)
    if layer == "gold":
        star = G.Star(tables["dim_customers"], tables["dim_products"], tables["fact_sales"])
        return AU.audit_gold(star).select(F.lit("star").alias("table_name"), "check_name", "violations")
    raise ValueError(f"unknown layer {layer!r}")


def audit_warehouse(spark: SparkSession, wh: Warehouse, as_of: dt.datetime) -> DataFrame:
    """Every layer's audit suite in one report, sorted by layer, table and check."""
    layers = [audit_layer(spark, wh, layer, as_of).select(F.lit(layer).alias("layer"), "*") for layer in ("bronze", "silver", "gold")]
    return sorted_report(reduce(DataFrame.unionByName, layers), ["layer", "table_name", "check_name"])


# Expected-result SQL (DuckDB dialect) over the bronze tables as views, for a load time of
# 2025-01-01 00:00:00.
_SILVER_COUNTS_SQL = """
SELECT 'crm_cust_info' AS table_name, count(DISTINCT cst_id)::BIGINT AS rows_written FROM crm_cust_info
UNION ALL SELECT 'crm_prd_info', count(*)::BIGINT FROM crm_prd_info
UNION ALL SELECT 'crm_sales_details', count(*)::BIGINT FROM crm_sales_details
UNION ALL SELECT 'erp_cust_az12', count(*)::BIGINT FROM erp_cust_az12
UNION ALL SELECT 'erp_loc_a101', count(*)::BIGINT FROM erp_loc_a101
UNION ALL SELECT 'erp_px_cat_g1v2', count(*)::BIGINT FROM erp_px_cat_g1v2
"""

LOAD_SILVER_SQL = _SILVER_COUNTS_SQL

_GOLD_COUNTS_SQL = """
SELECT 'dim_customers' AS relation, count(*)::BIGINT AS rows FROM dim_customers
UNION ALL SELECT 'dim_products', count(*)::BIGINT FROM dim_products
UNION ALL SELECT 'fact_sales', count(*)::BIGINT FROM fact_sales
"""

PUBLISH_GOLD_SQL = f"WITH {G.STAR_CTES_SQL} {_GOLD_COUNTS_SQL}"

REFRESH_WAREHOUSE_SQL = f"""
WITH {L.DELIVERY_BRONZE_CTES_SQL},
{G.STAR_CTES_SQL}
SELECT 'bronze' AS layer, t AS table_name, n AS rows FROM (
  SELECT 'crm_cust_info' AS t, count(*)::BIGINT AS n FROM crm_cust_info
  UNION ALL SELECT 'crm_prd_info', count(*)::BIGINT FROM crm_prd_info
  UNION ALL SELECT 'crm_sales_details', count(*)::BIGINT FROM crm_sales_details
  UNION ALL SELECT 'erp_cust_az12', count(*)::BIGINT FROM erp_cust_az12
  UNION ALL SELECT 'erp_loc_a101', count(*)::BIGINT FROM erp_loc_a101
  UNION ALL SELECT 'erp_px_cat_g1v2', count(*)::BIGINT FROM erp_px_cat_g1v2)
UNION ALL SELECT 'silver', table_name, rows_written FROM ({_SILVER_COUNTS_SQL})
UNION ALL SELECT 'gold', relation, rows FROM ({_GOLD_COUNTS_SQL})
"""

UPSERT_CUSTOMERS_SQL = f"""
WITH {L.DELIVERY_BRONZE_CTES_SQL.replace("crm_cust_info AS (", "delivered_customers AS (", 1)},
all_customers AS (SELECT * FROM crm_cust_info UNION ALL SELECT * FROM delivered_customers)
{SV.SILVER_CUSTOMERS_SQL.replace("FROM crm_cust_info WHERE", "FROM all_customers WHERE")}
"""

_LOOKUP_KEYS_SQL = {
    "erp_cust_az12": "CASE WHEN upper(substring(cid, 1, 3)) = 'NAS' THEN substring(cid, 4) ELSE cid END",
    "erp_loc_a101": "replace(cid, '-', '')",
    "erp_px_cat_g1v2": "id",
}


def _with_delivery_sql(table: str) -> str:
    """A bronze table after the delivery: all rows, or those of the latest file naming their key."""
    delivered = L.duckdb_typed_sql(table)
    if table not in _LOOKUP_KEYS_SQL:
        return f"{table} AS (SELECT * FROM main.{table} UNION ALL {delivered})"
    columns = ", ".join(S.BRONZE[table].names)
    return f"""{table} AS (SELECT {columns} FROM (
      SELECT {columns}, k, rank() OVER (PARTITION BY k ORDER BY landed_at DESC NULLS LAST, file_name DESC NULLS LAST) AS r FROM (
        SELECT {columns}, upper(rtrim({_LOOKUP_KEYS_SQL[table]}, ' ')) AS k, landed_at, file_name FROM (
          SELECT NULL AS file_name, * FROM main.{table} UNION ALL {delivered.replace("SELECT ", "SELECT file_name, ", 1)})
        LEFT JOIN (SELECT file_name, max(landed_at) AS landed_at FROM extract_lines GROUP BY file_name) USING (file_name)))
      WHERE k IS NULL OR r = 1)"""


APPLY_DELIVERY_SQL = f"""
WITH classified AS ({L.CLASSIFIED_LINES_SQL}),
{", ".join(_with_delivery_sql(t) for t in S.BRONZE)},
{G.STAR_CTES_SQL}
SELECT * FROM fact_sales
"""

AUDIT_WAREHOUSE_SQL = f"""
SELECT 'bronze' AS layer, * FROM ({AU.AUDIT_BRONZE_SQL})
UNION ALL SELECT 'silver', * FROM ({AU.AUDIT_SILVER_SQL})
UNION ALL SELECT 'gold', 'star', * FROM ({AU.AUDIT_GOLD_SQL})
"""
