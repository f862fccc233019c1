"""Runnable jobs: one function per query, each taking ``(spark, source_dir)``.

``source_dir`` holds the bronze tables as ``<name>.parquet``. Jobs that the warehouse must
persist (silver tables, dimensions, the published star) write into its tables (see
:mod:`layercake.sources.store`); the others return a lazy DataFrame.

Reports need a star. The dimensions of one set of source files and one load time are numbered and
stored once, by whichever job needs them first, and every later job uses the stored rows.

The load time is the moment a job starts. Pass ``as_of``, or set the session option
``spark.layercake.as_of`` (ISO timestamp), to load as of another time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from layercake.operators import profile as P
from layercake.plans import analytics as A
from layercake.plans import audits as AU
from layercake.plans import checks as C
from layercake.plans import demand as D
from layercake.plans import gold as G
from layercake.plans import history as H
from layercake.plans import insights as I
from layercake.plans import marketing as M
from layercake.plans import orders as O
from layercake.plans import pipeline as PL
from layercake.plans import silver as SV
from layercake.sources import landed as L
from layercake.sources.store import Warehouse
from layercake.sources.tables import read_bronze, read_table, source_id

#: Load time of jobs that are given none; None stands for now.
DEFAULT_AS_OF: dt.datetime | None = None
#: First month that is forecast by jobs that are given none; None stands for the month of the load time.
FORECAST_FROM: dt.date | None = None
LANDED_LINES = "file_name string, landed_at timestamp, line_no bigint, line string"


def load_time(spark: SparkSession, as_of: dt.datetime | None = None) -> dt.datetime:
    """The run's one load time: the argument, else the session option, else now."""
    if as_of is not None:
        return as_of
    configured = spark.conf.get("spark.layercake.as_of", None)
    return dt.datetime.fromisoformat(configured) if configured else DEFAULT_AS_OF or dt.datetime.now(dt.UTC).replace(tzinfo=None)


def warehouse(spark: SparkSession) -> Warehouse:
    """The session's warehouse; ``spark.layercake.warehouse.prefix`` tells several apart."""
    return Warehouse(spark, spark.conf.get("spark.layercake.warehouse.prefix", ""))


def _silver_job(spark: SparkSession, source_dir: str, table: str, as_of: dt.datetime | None) -> DataFrame:
    """Cleanse one bronze table, write it as the new silver version, and return what was stored."""
    df = SV.MODELS[table](read_table(spark, source_dir, table), load_time(spark, as_of))
    return warehouse(spark).full_refresh("silver", table, df)


# -- silver -----------------------------------------------------------------------------------
def silver_customers(spark: SparkSession, source_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    return _silver_job(spark, source_dir, "crm_cust_info", as_of)


def silver_products(spark: SparkSession, source_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    return _silver_job(spark, source_dir, "crm_prd_info", as_of)


def silver_sales(spark: SparkSession, source_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    return _silver_job(spark, source_dir, "crm_sales_details", as_of)


def silver_demographics(spark: SparkSession, source_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    return _silver_job(spark, source_dir, "erp_cust_az12", as_of)


def silver_locations(spark: SparkSession, source_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    return _silver_job(spark, source_dir, "erp_loc_a101", as_of)


def silver_categories(spark: SparkSession, source_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    return _silver_job(spark, source_dir, "erp_px_cat_g1v2", as_of)


# -- gold -------------------------------------------------------------------------------------
def _silver_plans(spark: SparkSession, source_dir: str, as_of: dt.datetime | None) -> dict[str, DataFrame]:
    return SV.build_silver(read_bronze(spark, source_dir), load_time(spark, as_of))


def _load_id(spark: SparkSession, source_dir: str, as_of: dt.datetime | None) -> str:
    """What a load of these files at this load time is called."""
    return f"{source_id(spark, source_dir)}-{load_time(spark, as_of):%Y%m%d%H%M%S%f}"


def _dimensions(spark: SparkSession, source_dir: str, as_of: dt.datetime | None, silver: dict[str, DataFrame] | None = None) -> tuple[DataFrame, DataFrame]:
    silver = silver or _silver_plans(spark, source_dir, as_of)
    return PL.stored_dimensions(warehouse(spark), silver, _load_id(spark, source_dir, as_of))


def star(spark: SparkSession, source_dir: str, as_of: dt.datetime | None = None) -> G.Star:
    """The star of one load: the fact computed from the bronze tables and the stored dimensions.

    Stored dimensions carry their real size, so the planner can broadcast a small one instead of
    shuffling the fact.
    """
    as_of = load_time(spark, as_of)
    silver = _silver_plans(spark, source_dir, as_of)
    customers, products = _dimensions(spark, source_dir, as_of, silver)
    return G.star_of(silver["crm_sales_details"], customers, products)


def published_star(spark: SparkSession) -> G.Star:
    """The star last published by ``publish_gold``, ``refresh_warehouse`` or a delivery (one load).

    Reports in production read this: ``A.sales_by_country_category(jobs.published_star(spark))``.
    """
    gold = warehouse(spark).snapshot("gold")
    return G.Star(gold["dim_customers"], gold["dim_products"], gold["fact_sales"])


def dim_customers(spark: SparkSession, source_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    return _dimensions(spark, source_dir, load_time(spark, as_of))[0]


def dim_products(spark: SparkSession, source_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    return _dimensions(spark, source_dir, load_time(spark, as_of))[1]


# -- analytics over the star ------------------------------------------------------------------
def sales_by_country_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.sales_by_country_category(star(spark, source_dir))


def monthly_sales_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.monthly_sales_trend(star(spark, source_dir))


def cumulative_monthly_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.cumulative_monthly_sales(star(spark, source_dir))


def top_customers_by_revenue(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    return A.top_customers_by_revenue(star(spark, source_dir), k)


def product_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.product_performance(star(spark, source_dir))


def customer_order_summary(spark: SparkSession, source_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    return A.customer_order_summary(star(spark, source_dir, as_of), load_time(spark, as_of))


def category_share_of_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.category_share_of_sales(star(spark, source_dir))


def yearly_product_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.yearly_product_growth(star(spark, source_dir))


def sales_by_product_line_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.sales_by_product_line_year(star(spark, source_dir))


def shipping_lead_times(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.shipping_lead_times(star(spark, source_dir))


def customers_without_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.customers_without_orders(star(spark, source_dir))


def customers_by_country_gender(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.customers_by_country_gender(dim_customers(spark, source_dir))


def approx_order_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.approx_order_value_quantiles(star(spark, source_dir))


def gross_margin_by_category_year(spark: SparkSession, source_dir: str) -> DataFrame:
    products = SV.silver_products(read_table(spark, source_dir, "crm_prd_info"), load_time(spark))
    return A.gross_margin_by_category_year(star(spark, source_dir), products)


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    return M.products_bought_together(read_table(spark, source_dir, "crm_sales_details"))


def recommend_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Up to ten products for every customer that others buy together with theirs."""
    products = SV.silver_products(read_table(spark, source_dir, "crm_prd_info"), load_time(spark))
    return M.recommend_products(read_table(spark, source_dir, "crm_sales_details"), products)


def repair_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleansed sales lines with dates and customers recovered from their orders."""
    sales = SV.silver_sales(read_table(spark, source_dir, "crm_sales_details"), load_time(spark))
    return O.repair_order_lines(sales, read_table(spark, source_dir, "crm_cust_info"))


def forecast_product_demand(spark: SparkSession, source_dir: str, from_month: dt.date | None = None) -> DataFrame:
    """Units of each product in three months, beginning with that of the load time unless told otherwise."""
    sales = SV.silver_sales(read_table(spark, source_dir, "crm_sales_details"), load_time(spark))
    return D.forecast_product_demand(sales, from_month or FORECAST_FROM or load_time(spark).date())


def customer_rfm_scores(spark: SparkSession, source_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    as_of = load_time(spark, as_of)
    return M.customer_rfm_scores(star(spark, source_dir, as_of), as_of)


def silver_code_domains(spark: SparkSession, source_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    return I.silver_code_domains(_silver_plans(spark, source_dir, as_of))


def product_versions_as_of(spark: SparkSession, source_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    silver = _silver_plans(spark, source_dir, as_of)
    return I.product_versions_as_of(silver["crm_sales_details"], silver["crm_prd_info"])


def reconcile_sales_layers(spark: SparkSession, source_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    raw = read_table(spark, source_dir, "crm_sales_details")
    return I.reconcile_sales_layers(raw, SV.silver_sales(raw, load_time(spark, as_of)), star(spark, source_dir, as_of).fact_sales)


def customer_age_bands(spark: SparkSession, source_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    as_of = load_time(spark, as_of)
    return I.customer_age_bands(star(spark, source_dir, as_of), as_of)


def repeat_purchase_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.repeat_purchase_rate(star(spark, source_dir))


def orphan_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.orphan_facts(star(spark, source_dir))


# -- checks on bronze -------------------------------------------------------------------------
def _bronze(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return read_table(spark, source_dir, name)


def customer_id_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.customer_id_violations(_bronze(spark, source_dir, "crm_cust_info"))


def untrimmed_customer_names(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.untrimmed_customer_names(_bronze(spark, source_dir, "crm_cust_info"))


def untrimmed_product_names(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.untrimmed_product_names(_bronze(spark, source_dir, "crm_prd_info"))


def customer_code_domains(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.customer_code_domains(_bronze(spark, source_dir, "crm_cust_info"))


def product_id_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.product_id_violations(_bronze(spark, source_dir, "crm_prd_info"))


def products_without_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.products_without_category(
        _bronze(spark, source_dir, "crm_prd_info"), _bronze(spark, source_dir, "erp_px_cat_g1v2")
    )


def products_never_sold(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.products_never_sold(
        _bronze(spark, source_dir, "crm_prd_info"), _bronze(spark, source_dir, "crm_sales_details")
    )


def negative_or_null_costs(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.negative_or_null_costs(_bronze(spark, source_dir, "crm_prd_info"))


def product_line_domain(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.product_line_domain(_bronze(spark, source_dir, "crm_prd_info"))


def product_date_order_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.product_date_order_violations(_bronze(spark, source_dir, "crm_prd_info"))


def validity_preview(spark: SparkSession, source_dir: str, keys=None) -> DataFrame:
    """Rebuilt validity of the chosen raw keys; by default every key with several versions."""
    products = _bronze(spark, source_dir, "crm_prd_info")
    return C.validity_preview(products, C.multi_version_keys(products) if keys is None else keys)


def untrimmed_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.untrimmed_categories(_bronze(spark, source_dir, "erp_px_cat_g1v2"))


def category_domains(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.category_domains(_bronze(spark, source_dir, "erp_px_cat_g1v2"))


def untrimmed_sales_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.untrimmed_sales_keys(_bronze(spark, source_dir, "crm_sales_details"))


def sales_unknown_products(spark: SparkSession, source_dir: str) -> DataFrame:
    products = SV.silver_products(_bronze(spark, source_dir, "crm_prd_info"), load_time(spark))
    return C.sales_unknown_products(_bronze(spark, source_dir, "crm_sales_details"), products)


def sales_unknown_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.sales_unknown_customers(
        _bronze(spark, source_dir, "crm_sales_details"), _bronze(spark, source_dir, "crm_cust_info")
    )


def invalid_sales_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.invalid_sales_dates(_bronze(spark, source_dir, "crm_sales_details"))


def sales_date_order_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.sales_date_order_violations(_bronze(spark, source_dir, "crm_sales_details"))


def measure_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.measure_violations(_bronze(spark, source_dir, "crm_sales_details"))


def measure_repair_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.measure_repair_preview(_bronze(spark, source_dir, "crm_sales_details"))


def preview_sales(spark: SparkSession, source_dir: str, where=None) -> DataFrame:
    return C.preview_sales(_bronze(spark, source_dir, "crm_sales_details"), where)


def birthdates_out_of_range(spark: SparkSession, source_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    return C.birthdates_out_of_range(_bronze(spark, source_dir, "erp_cust_az12"), load_time(spark, as_of))


def gender_mapping_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.gender_mapping_audit(_bronze(spark, source_dir, "erp_cust_az12"))


def country_mapping_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.country_mapping_audit(_bronze(spark, source_dir, "erp_loc_a101"))


def overlong_values(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.overlong_in_tables(read_bronze(spark, source_dir))


def approx_column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.profile_tables(read_bronze(spark, source_dir))


# -- checks on silver and on the assembled star -----------------------------------------------
def silver_measure_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    sales = SV.silver_sales(_bronze(spark, source_dir, "crm_sales_details"), load_time(spark))
    return C.silver_measure_violations(sales)


def silver_validity_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    products = SV.silver_products(_bronze(spark, source_dir, "crm_prd_info"), load_time(spark))
    return C.silver_validity_violations(products)


def customer_join_fanout(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _silver_plans(spark, source_dir, None)
    return C.customer_join_fanout(s["crm_cust_info"], s["erp_cust_az12"], s["erp_loc_a101"])


def product_join_fanout(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _silver_plans(spark, source_dir, None)
    return C.product_join_fanout(s["crm_prd_info"], s["erp_px_cat_g1v2"])


def duplicate_current_products(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _silver_plans(spark, source_dir, None)
    return C.duplicate_current_products(G.dim_products(s["crm_prd_info"], s["erp_px_cat_g1v2"]))


def gender_source_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _silver_plans(spark, source_dir, None)
    return C.gender_source_conflicts(s["crm_cust_info"], s["erp_cust_az12"], s["erp_loc_a101"])


# -- loads and pipelines ----------------------------------------------------------------------
def landed_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.schema(LANDED_LINES).parquet(f"{source_dir.rstrip('/')}/extract_lines.parquet")


def customer_history(spark: SparkSession, source_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Every version of every customer's attributes, stored as the table ``customer_history`` of the silver layer."""
    delivered = L.typed_rows(L.classify_lines(landed_lines(spark, source_dir)), "crm_cust_info")
    records = read_table(spark, source_dir, "crm_cust_info").unionByName(delivered)
    return warehouse(spark).full_refresh("silver", "customer_history", H.customer_history(records, load_time(spark, as_of)))


def csv_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    return L.rejected_lines(L.classify_lines(landed_lines(spark, source_dir)))


def load_bronze(spark: SparkSession, source_dir: str) -> DataFrame:
    return PL.load_bronze(spark, landed_lines(spark, source_dir), warehouse(spark))


def load_silver(spark: SparkSession, source_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    return PL.load_silver(spark, warehouse(spark), load_time(spark, as_of), read_bronze(spark, source_dir))


def publish_gold(spark: SparkSession, source_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    as_of, wh = load_time(spark, as_of), warehouse(spark)
    PL.load_silver(spark, wh, as_of, read_bronze(spark, source_dir))
    return PL.publish_gold(spark, wh, load_id=_load_id(spark, source_dir, as_of))


def fact_sales(spark: SparkSession, source_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Publish the star of this load and return its fact as stored."""
    publish_gold(spark, source_dir, as_of)
    return warehouse(spark).table("gold", "fact_sales")


def refresh_warehouse(spark: SparkSession, source_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    return PL.refresh_warehouse(spark, landed_lines(spark, source_dir), warehouse(spark), load_time(spark, as_of))


def load_durations(spark: SparkSession, source_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    return PL.load_durations(spark, landed_lines(spark, source_dir), warehouse(spark), load_time(spark, as_of))


def upsert_customers(spark: SparkSession, source_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Merge this folder's landed customer records into the loaded warehouse."""
    return PL.upsert_customers(warehouse(spark), landed_lines(spark, source_dir), load_time(spark, as_of))


def apply_delivery(spark: SparkSession, source_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Add this folder's landed delivery to the loaded warehouse and return the published fact."""
    return PL.apply_delivery(spark, landed_lines(spark, source_dir), warehouse(spark), load_time(spark, as_of))


# -- audit suites -----------------------------------------------------------------------------
def audit_bronze(spark: SparkSession, source_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    bronze, when = read_bronze(spark, source_dir), load_time(spark, as_of)
    return AU.audit_bronze(bronze, SV.silver_products(bronze["crm_prd_info"], when), when)


def audit_silver(spark: SparkSession, source_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Load the silver tables and audit them as stored, so that no check cleanses bronze again."""
    load_silver(spark, source_dir, as_of)
    return PL.audit_layer(spark, warehouse(spark), "silver", load_time(spark, as_of))


def audit_warehouse(spark: SparkSession, source_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Load the warehouse and audit all its layers: one sorted report of every check."""
    as_of = load_time(spark, as_of)
    PL.start_warehouse(warehouse(spark), read_bronze(spark, source_dir))
    publish_gold(spark, source_dir, as_of)
    return PL.audit_warehouse(spark, warehouse(spark), as_of)


def audit_gold(spark: SparkSession, source_dir: str) -> DataFrame:
    return AU.audit_gold(star(spark, source_dir))
