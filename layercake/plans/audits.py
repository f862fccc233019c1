"""Audit suites: every check of a layer as one job returning violations per table and check.

All rules that look at one row at a time (row rules, long values, labels) are counted by a single
aggregate, so a table is scanned once for all of them. Key, anti-join and fan-out checks need
aggregates of their own. The result is one small DataFrame: (table_name, check_name, violations), sorted
by table and check, with a row for every check that found nothing as well.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from layercake import functions as fx
from layercake import schemas as S
from layercake.operators.quality import sorted_report
from layercake.plans import checks as C
from layercake.plans.gold import STAR_CTES_SQL, Star
from layercake.plans.insights import ALLOWED_LABELS

AUDIT_SCHEMA = "table_name string, check_name string, violations bigint"


def row_rules(df: DataFrame, table: str, rules: dict[str, Column]) -> DataFrame:
    """Violations of every rule, all counted in one scan of ``df``.

    A rule is a condition that holds for a violating row, or the number of violations in a row.
    """
    counts = df.agg(*[F.coalesce(F.sum(rule.cast("bigint")), F.lit(0)).alias(f"_r{i}") for i, rule in enumerate(rules.values())])
    cells = F.array(*[F.struct(F.lit(name).alias("check_name"), F.col(f"_r{i}").alias("violations")) for i, name in enumerate(rules)])
    return counts.select(F.explode(cells).alias("_c")).select(F.lit(table).alias("table_name"), "_c.check_name", "_c.violations")


def overlong_cells(table: str, limit: int = S.TEXT_LIMIT) -> Column:
    """How many text values of a bronze row are longer than declared."""
    texts = [f.name for f in S.BRONZE[table].fields if isinstance(f.dataType, T.StringType)]
    return reduce(Column.__add__, [F.coalesce((F.length(c) > limit).cast("int"), F.lit(0)) for c in texts])


def wrong_labels(table: str) -> Column:
    """How many code columns of a silver row hold something other than an allowed label."""
    lists = {c: labels for (t, c), labels in ALLOWED_LABELS.items() if t == table and labels}
    return reduce(Column.__add__, [F.coalesce((~F.col(c).isin(labels)).cast("int"), F.lit(1)) for c, labels in lists.items()])


def counted(df: DataFrame, table: str, check: str) -> DataFrame:
    """Number of rows of a violations DataFrame, as one audit row."""
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("violations")).select(
        F.lit(table).alias("table_name"), F.lit(check).alias("check_name"), "violations"
    )


def _report(parts: list[DataFrame]) -> DataFrame:
    """All checks in one report, in the order of their first columns."""
    together = reduce(DataFrame.unionByName, parts)
    return sorted_report(together, [c for c in together.columns if c != "violations"])


def _outside(col: str, allowed: list[str]) -> Column:
    """A non-NULL code that the closed code list does not know (after trim and upper-case)."""
    return F.col(col).isNotNull() & ~fx.code_key(col).isin(allowed)


def audit_bronze(bronze: dict[str, DataFrame], silver_products: DataFrame, as_of: dt.datetime) -> DataFrame:
    """The bronze profiling suite."""
    cust, prd, sales = bronze["crm_cust_info"], bronze["crm_prd_info"], bronze["crm_sales_details"]
    demo, loc, cat = bronze["erp_cust_az12"], bronze["erp_loc_a101"], bronze["erp_px_cat_g1v2"]
    return _report([
        row_rules(cust, "crm_cust_info", {
            "overlong_values": overlong_cells("crm_cust_info"),
            "untrimmed_names": fx.is_untrimmed("cst_firstname") | fx.is_untrimmed("cst_lastname"),
            "unknown_marital_status": _outside("cst_marital_status", list(S.MARITAL_STATUS_CODES)),
            "unknown_gender": _outside("cst_gndr", list(S.CRM_GENDER_CODES)),
        }),
        counted(C.customer_id_violations(cust), "crm_cust_info", "id_violations"),
        row_rules(prd, "crm_prd_info", {
            "overlong_values": overlong_cells("crm_prd_info"),
            "negative_or_null_cost": F.col("prd_cost").isNull() | (F.col("prd_cost") < 0),
            "end_before_start": F.coalesce(F.col("prd_end_dt") < F.col("prd_start_dt"), F.lit(False)),
            "untrimmed_names": fx.is_untrimmed("prd_nm"),
            "unknown_product_line": _outside("prd_line", list(S.PRODUCT_LINE_CODES)),
        }),
        counted(C.product_id_violations(prd), "crm_prd_info", "id_violations"),
        counted(C.products_without_category(prd, cat), "crm_prd_info", "without_category"),
        counted(C.products_never_sold(prd, sales), "crm_prd_info", "never_sold"),
        row_rules(sales, "crm_sales_details", {
            "overlong_values": overlong_cells("crm_sales_details"),
            "untrimmed_keys": fx.is_untrimmed("sls_ord_num") | fx.is_untrimmed("sls_prd_key"),
            "invalid_dates": fx.invalid_int_date("sls_order_dt") | fx.invalid_int_date("sls_ship_dt")
            | fx.invalid_int_date("sls_due_dt"),
            "ordered_after_shipped_or_due": F.coalesce(F.col("sls_order_dt") > F.col("sls_ship_dt"), F.lit(False))
            | F.coalesce(F.col("sls_order_dt") > F.col("sls_due_dt"), F.lit(False)),
            "breaks_amount_rule": fx.breaks_amount_rule("sls_sales", "sls_quantity", "sls_price"),
        }),
        counted(C.sales_unknown_products(sales, silver_products), "crm_sales_details", "unknown_product"),
        counted(C.sales_unknown_customers(sales, cust), "crm_sales_details", "unknown_customer"),
        row_rules(demo, "erp_cust_az12", {
            "overlong_values": overlong_cells("erp_cust_az12"),
            "birthdate_out_of_range": (F.col("bdate") < F.lit(C.OLDEST_BIRTHDATE)) | (F.col("bdate") > fx.as_of_date(as_of)),
            "unknown_gender": _outside("gen", list(S.ERP_GENDER_CODES)),
        }),
        row_rules(loc, "erp_loc_a101", {
            "overlong_values": overlong_cells("erp_loc_a101"),
            "blank_country": F.col("cntry").isNull() | (fx.trim_spaces("cntry") == ""),
        }),
        row_rules(cat, "erp_px_cat_g1v2", {
            "overlong_values": overlong_cells("erp_px_cat_g1v2"),
            "untrimmed_values": fx.is_untrimmed("cat") | fx.is_untrimmed("subcat") | fx.is_untrimmed("maintenance"),
        }),
    ])


def audit_silver(silver: dict[str, DataFrame], as_of: dt.datetime) -> DataFrame:
    """The silver validation suite."""
    cust, prd, sales = silver["crm_cust_info"], silver["crm_prd_info"], silver["crm_sales_details"]
    demo, loc = silver["erp_cust_az12"], silver["erp_loc_a101"]
    return _report([
        counted(C.customer_id_violations(cust), "crm_cust_info", "id_violations"),
        row_rules(cust, "crm_cust_info", {
            "wrong_labels": wrong_labels("crm_cust_info"),
            "untrimmed_names": fx.is_untrimmed("cst_firstname") | fx.is_untrimmed("cst_lastname"),
        }),
        row_rules(prd, "crm_prd_info", {
            "wrong_labels": wrong_labels("crm_prd_info"),
            "negative_or_null_cost": F.col("prd_cost").isNull() | (F.col("prd_cost") < 0),
            "end_before_start": F.coalesce(F.col("prd_end_dt") < F.col("prd_start_dt"), F.lit(False)),
            "untrimmed_names": fx.is_untrimmed("prd_nm"),
        }),
        counted(C.product_id_violations(prd), "crm_prd_info", "id_violations"),
        row_rules(sales, "crm_sales_details", {
            "ordered_after_shipped_or_due": F.coalesce(F.col("sls_order_dt") > F.col("sls_ship_dt"), F.lit(False))
            | F.coalesce(F.col("sls_order_dt") > F.col("sls_due_dt"), F.lit(False)),
            "breaks_amount_rule": fx.breaks_amount_rule("sls_sales", "sls_quantity", "sls_price"),
        }),
        counted(C.silver_measure_violations(sales), "crm_sales_details", "distinct_bad_triples"),
        row_rules(demo, "erp_cust_az12", {
            "wrong_labels": wrong_labels("erp_cust_az12"),
            "birthdate_out_of_range": (F.col("bdate") < F.lit(C.OLDEST_BIRTHDATE)) | (F.col("bdate") > fx.as_of_date(as_of)),
        }),
        row_rules(loc, "erp_loc_a101", {"blank_country": F.col("cntry") == F.lit(S.UNKNOWN)}),
        counted(C.customer_join_fanout(cust, demo, loc), "crm_cust_info", "join_fanout"),
        counted(C.product_join_fanout(prd, silver["erp_px_cat_g1v2"]), "crm_prd_info", "join_fanout"),
    ])


def _repeated(df: DataFrame, key: Column) -> DataFrame:
    """Key values on more than one row (NULL as one value)."""
    return df.groupBy(key.alias("_k")).count().where("count > 1")


def _orphans(fact: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """Number of fact rows whose key is NULL or absent from the dimension.

    Fact rows are counted per key first, so a key travels once however many rows share it.
    """
    lines = fact.groupBy(key).agg(F.count(F.lit(1)).alias("_lines"))
    return lines.join(dim.select(key), key, "left_anti").agg(F.coalesce(F.sum("_lines"), F.lit(0)).cast("bigint").alias("violations"))


def audit_gold(star: Star) -> DataFrame:
    """Exactly six checks of the star, (check_name, violations); zero means pass."""
    dc, dp, fact = star.dim_customers, star.dim_products, star.fact_sales
    checks = [
        ("duplicate_customer_key", _repeated(dc, F.col("customer_key"))),
        ("duplicate_product_key", _repeated(dp, F.col("product_key"))),
        ("customer_fanout", _repeated(dc, F.col("customer_id"))),
        ("product_fanout", _repeated(dp, fx.match_key("product_number"))),
    ]
    parts = [df.agg(F.count(F.lit(1)).cast("bigint").alias("violations")).select(
        F.lit(name).alias("check_name"), "violations") for name, df in checks]
    parts += [_orphans(fact, dim, key).select(F.lit(name).alias("check_name"), "violations") for name, dim, key in (
        ("orphan_customer", dc, "customer_key"), ("orphan_product", dp, "product_key"))]
    return _report(parts)


AUDIT_GOLD_SQL = f"""
WITH {STAR_CTES_SQL}
SELECT 'duplicate_customer_key' AS check_name,
       (SELECT count(*) FROM (SELECT customer_key FROM dim_customers GROUP BY 1 HAVING count(*) > 1))::BIGINT
         AS violations
UNION ALL SELECT 'duplicate_product_key',
       (SELECT count(*) FROM (SELECT product_key FROM dim_products GROUP BY 1 HAVING count(*) > 1))::BIGINT
UNION ALL SELECT 'customer_fanout',
       (SELECT count(*) FROM (SELECT customer_id FROM dim_customers GROUP BY 1 HAVING count(*) > 1))::BIGINT
UNION ALL SELECT 'product_fanout',
       (SELECT count(*) FROM (SELECT upper(rtrim(product_number, ' ')) FROM dim_products GROUP BY 1
                              HAVING count(*) > 1))::BIGINT
UNION ALL SELECT 'orphan_customer',
       (SELECT count(*) FROM fact_sales f
        WHERE NOT EXISTS (SELECT 1 FROM dim_customers c WHERE c.customer_key = f.customer_key))::BIGINT
UNION ALL SELECT 'orphan_product',
       (SELECT count(*) FROM fact_sales f
        WHERE NOT EXISTS (SELECT 1 FROM dim_products p WHERE p.product_key = f.product_key))::BIGINT
"""



def _count(sql: str) -> str:
    return f"(SELECT count(*) FROM ({sql}))::BIGINT"


def _rule(table: str, check: str, condition: str, source: str | None = None) -> str:
    return (f"SELECT '{table}' AS table_name, '{check}' AS check_name, "
            f"(count(*) FILTER (WHERE {condition}))::BIGINT AS violations FROM {source or table}")


def _counted(table: str, check: str, sql: str) -> str:
    return f"SELECT '{table}' AS table_name, '{check}' AS check_name, {_count(sql)} AS violations"


def _outside_sql(col: str, codes: list[str]) -> str:
    listed = ", ".join(f"'{c}'" for c in codes)
    return f"({col} IS NOT NULL AND upper(trim({col}, ' ')) NOT IN ({listed}))"


def _invalid_date_sql(col: str) -> str:
    return (f"coalesce({col} <= 0 OR length(CAST({col} AS VARCHAR)) <> 8 OR {col} > 20500101 "
            f"OR {col} < 19000101, false)")


def _untrimmed(*cols: str) -> str:
    return "(" + " OR ".join(f"coalesce({c} <> trim({c}, ' '), false)" for c in cols) + ")"


_ORDERED_LATE = "(coalesce(sls_order_dt > sls_ship_dt, false) OR coalesce(sls_order_dt > sls_due_dt, false))"
_BREAKS = """(sls_sales IS NULL OR sls_quantity IS NULL OR sls_price IS NULL OR sls_sales <= 0
  OR sls_quantity <= 0 OR sls_price <= 0
  OR CAST(sls_sales AS BIGINT) <> CAST(sls_quantity AS BIGINT) * sls_price)"""
_OUT_OF_RANGE = "bdate < DATE '1924-01-01' OR bdate > DATE '2025-01-01'"

_OVERLONG_CELLS_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name FROM {table} CROSS JOIN (VALUES {', '.join(f'({i})' for i in range(len(texts)))}) "
    f"AS cell(i) WHERE " + " OR ".join(f"(i = {i} AND coalesce(length({c}) > {S.TEXT_LIMIT}, false))"
                                        for i, c in enumerate(texts))
    for table, texts in (
        (t, [f.name for f in schema.fields if f.dataType.typeName() == "string"]) for t, schema in S.BRONZE.items()
    )
)

# Expected-result SQL (DuckDB dialect) for the two audit suites, over the bronze tables as
# views and a load time of 2025-01-01.
AUDIT_BRONZE_SQL = "\nUNION ALL ".join([
    _rule("crm_cust_info", "untrimmed_names", _untrimmed("cst_firstname", "cst_lastname")),
    _rule("crm_cust_info", "unknown_marital_status", _outside_sql("cst_marital_status", list(S.MARITAL_STATUS_CODES))),
    _rule("crm_cust_info", "unknown_gender", _outside_sql("cst_gndr", list(S.CRM_GENDER_CODES))),
    _counted("crm_cust_info", "id_violations", C.CUSTOMER_ID_VIOLATIONS_SQL),
    _rule("crm_prd_info", "negative_or_null_cost", "prd_cost IS NULL OR prd_cost < 0"),
    _rule("crm_prd_info", "end_before_start", "coalesce(prd_end_dt < prd_start_dt, false)"),
    _rule("crm_prd_info", "unknown_product_line", _outside_sql("prd_line", list(S.PRODUCT_LINE_CODES))),
    _counted("crm_prd_info", "id_violations", C.PRODUCT_ID_VIOLATIONS_SQL),
    _counted("crm_prd_info", "without_category", C.PRODUCTS_WITHOUT_CATEGORY_SQL),
    _counted("crm_prd_info", "never_sold", C.PRODUCTS_NEVER_SOLD_SQL),
    _rule("crm_sales_details", "untrimmed_keys", _untrimmed("sls_ord_num", "sls_prd_key")),
    _rule("crm_sales_details", "invalid_dates", " OR ".join(
        _invalid_date_sql(c) for c in ("sls_order_dt", "sls_ship_dt", "sls_due_dt"))),
    _rule("crm_sales_details", "ordered_after_shipped_or_due", _ORDERED_LATE),
    _rule("crm_sales_details", "breaks_amount_rule", _BREAKS),
    _counted("crm_sales_details", "unknown_product", C.SALES_UNKNOWN_PRODUCTS_SQL),
    _counted("crm_sales_details", "unknown_customer", C.SALES_UNKNOWN_CUSTOMERS_SQL),
    _rule("erp_cust_az12", "birthdate_out_of_range", _OUT_OF_RANGE),
    _rule("erp_cust_az12", "unknown_gender", _outside_sql("gen", list(S.ERP_GENDER_CODES))),
    _rule("erp_loc_a101", "blank_country", "cntry IS NULL OR trim(cntry, ' ') = ''"),
    _rule("erp_px_cat_g1v2", "untrimmed_values", _untrimmed("cat", "subcat", "maintenance")),
    *[_counted(t, "overlong_values", f"SELECT * FROM ({_OVERLONG_CELLS_SQL}) WHERE table_name = '{t}'") for t in S.BRONZE],
    _rule("crm_prd_info", "untrimmed_names", _untrimmed("prd_nm")),
])



def _wrong_labels_sql(table: str, source: str) -> str:
    lists = {c: labels for (t, c), labels in ALLOWED_LABELS.items() if t == table and labels}
    cells = " + ".join("CASE WHEN {} IN ({}) THEN 0 ELSE 1 END".format(c, ", ".join(f"'{x}'" for x in labels)) for c, labels in lists.items())
    return f"SELECT '{table}' AS table_name, 'wrong_labels' AS check_name, coalesce(sum({cells}), 0)::BIGINT AS violations FROM {source}"


AUDIT_SILVER_SQL = f"WITH {STAR_CTES_SQL} " + "\nUNION ALL ".join([
    _wrong_labels_sql("crm_cust_info", "silver_customers"),
    _wrong_labels_sql("crm_prd_info", "silver_products"),
    _wrong_labels_sql("erp_cust_az12", "silver_demographics"),
    _rule("crm_prd_info", "untrimmed_names", _untrimmed("prd_nm"), "silver_products"),
    _counted("crm_cust_info", "id_violations",
             "SELECT cst_id FROM silver_customers GROUP BY cst_id HAVING count(*) > 1 OR cst_id IS NULL"),
    _rule("crm_cust_info", "untrimmed_names", _untrimmed("cst_firstname", "cst_lastname"), "silver_customers"),
    _rule("crm_prd_info", "negative_or_null_cost", "prd_cost IS NULL OR prd_cost < 0", "silver_products"),
    _rule("crm_prd_info", "end_before_start", "coalesce(prd_end_dt < prd_start_dt, false)", "silver_products"),
    _counted("crm_prd_info", "id_violations",
             "SELECT prd_id FROM silver_products GROUP BY prd_id HAVING count(*) > 1 OR prd_id IS NULL"),
    _rule("crm_sales_details", "ordered_after_shipped_or_due", _ORDERED_LATE, "silver_sales"),
    _rule("crm_sales_details", "breaks_amount_rule", _BREAKS, "silver_sales"),
    _counted("crm_sales_details", "distinct_bad_triples",
             f"SELECT DISTINCT sls_sales, sls_quantity, sls_price FROM silver_sales WHERE {_BREAKS}"),
    _rule("erp_cust_az12", "birthdate_out_of_range", _OUT_OF_RANGE, "silver_demographics"),
    _rule("erp_loc_a101", "blank_country", "cntry = 'n/a'", "silver_locations"),
    _counted("crm_cust_info", "join_fanout",
             "SELECT customer_id FROM assembled_customers GROUP BY customer_id HAVING count(*) >= 2"),
    _counted("crm_prd_info", "join_fanout",
             "SELECT product_id FROM assembled_products GROUP BY product_id HAVING count(*) >= 2"),
])
