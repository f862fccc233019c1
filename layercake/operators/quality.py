"""Data-quality operators. Each returns the offending rows or values; empty means pass.

They are plain filters, anti joins and partial-then-final aggregations, so each check is one
scan of its table (plus one of the parent table for anti joins).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layercake import functions as fx
from layercake.operators.dimensional import lookup_surrogate_keys


def key_violations(df: DataFrame, keys: Sequence[str], flag_null: bool = True, name: str = "row_count") -> DataFrame:
    """Key values on two or more rows, with their row count; with ``flag_null`` a key
    containing NULL is reported even on a single row (all NULL rows counted together)."""
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))
    bad = F.col(name) > 1
    if flag_null:
        for k in keys:
            bad = bad | F.col(k).isNull()
    return counted.where(bad)


def value_domains(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Each listed column's distinct exact values (NULL included), as (column_name, value)."""
    long = df.select(
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols
        ])).alias("_d")
    ).select("_d.column_name", "_d.value")
    return long.distinct()


def mapping_audit(df: DataFrame, col: str, rule: Column, out: str) -> DataFrame:
    """Distinct raw values beside their standardized form (``rule`` is an expression of ``col``).

    The raw column is deduplicated first, so the rule runs once per distinct value.
    """
    return df.select(col).distinct().select(col, rule.alias(out))


def untrimmed_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows where any listed text column carries a leading or trailing space."""
    flag = F.lit(False)
    for c in cols:
        flag = flag | fx.is_untrimmed(c)
    return df.where(flag)


def unmatched_keys(
    child: DataFrame, child_key: Column, parent: DataFrame, parent_key: Column
) -> DataFrame:
    """Child rows whose key matches no parent key.

    A NULL child key matches nothing and is reported; NULL parent keys hide nothing. Parent
    keys are deduplicated map-side first, so a key repeated on many parent rows (a product
    sold everywhere) costs one row per task in the shuffle. Child rows of a dominant key are
    dealt over many tasks.
    """
    keys = parent.select(parent_key.alias("_parent_key")).where(F.col("_parent_key").isNotNull()).distinct().withColumn("_matched", F.lit(True))
    return lookup_surrogate_keys(child, [(keys, child_key, "_parent_key", "_matched")]).where(F.col("_matched").isNull()).drop("_matched")


def unmatched_keys_null_aware(child: DataFrame, child_key: Column, parent: DataFrame, parent_key: Column) -> DataFrame:
    """Child rows that SQL's ``key NOT IN (parent keys)`` keeps.

    Nothing when any parent key is NULL; every child row (NULL keys included) when the parent
    is empty; otherwise the anti join without NULL child keys. The parent is summarized to
    one row (key count, has NULL) first, read as two values.
    """
    summary = parent.agg(
        F.count(F.lit(1)).alias("rows"),
        F.max(parent_key.isNull().cast("int")).alias("has_null"),
    ).first()
    if summary["rows"] == 0:
        return child
    if summary["has_null"]:
        return child.limit(0)
    return unmatched_keys(child, child_key, parent, parent_key).where(child_key.isNotNull())


def join_fanout(base: DataFrame, key: str, name: str = "row_count") -> DataFrame:
    """Base keys that occur on two or more rows after enrichment (NULL as one key)."""
    return base.groupBy(key).agg(F.count(F.lit(1)).alias(name)).where(F.col(name) >= 2)


def source_conflicts(df: DataFrame, primary: str, fallback: str, resolved: str | None = None) -> DataFrame:
    """Distinct combinations of two sources' values, with the resolved value if given."""
    cols = [primary, fallback] + ([resolved] if resolved else [])
    return df.select(*cols).distinct()


def date_order_violations(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Rows where an earlier column is greater than its later one; equal or NULL passes."""
    # A comparison with a NULL side is unknown, which a filter drops: no coalesce needed,
    # and the plain comparisons let Spark push NOT NULL filters into the scan.
    flag = None
    for earlier, later in pairs:
        cmp = F.col(earlier) > F.col(later)
        flag = cmp if flag is None else flag | cmp
    return df.where(flag)


def invalid_int_dates(df: DataFrame, cols: Sequence[str], carry: Sequence[str], lo: int = 19000101,
                      hi: int = 20500101) -> DataFrame:
    """One row per (row, column) whose raw integer date is implausible, in one scan.

    Output: the ``carry`` columns, ``column_name`` and ``value`` (zero shown as NULL).
    """
    found = F.filter(
        F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"), fx.invalid_int_date(c, lo, hi).alias("bad"))
            for c in cols
        ]),
        lambda x: x["bad"],
    )
    return df.select(*carry, F.explode(found).alias("_f")).select(
        *carry, F.col("_f.column_name").alias("column_name"), F.nullif(F.col("_f.value"), F.lit(0)).alias("value")
    )


def negative_or_null(df: DataFrame, col: str) -> DataFrame:
    """Rows whose value is NULL or below zero; zero passes."""
    return df.where(F.col(col).isNull() | (F.col(col) < 0))


def measure_violations(df: DataFrame, amount: str, qty: str, price: str) -> DataFrame:
    """Distinct (amount, qty, price) triples breaking amount = qty * price, all positive."""
    return df.where(fx.breaks_amount_rule(amount, qty, price)).select(amount, qty, price).distinct()


def measure_repair_preview(df: DataFrame, amount: str, qty: str, price: str) -> DataFrame:
    """Distinct repaired triples of the rows that break the amount rule (raw values)."""
    new_amount, new_price = fx.repaired_measures(amount, qty, price)
    return df.where(fx.breaks_amount_rule(amount, qty, price)).select(
        new_amount.alias(amount), F.col(qty), new_price.alias(price)
    ).distinct()


def dates_out_of_range(df: DataFrame, col: str, lo, hi) -> DataFrame:
    """Distinct dates before ``lo`` or after ``hi``; NULL never appears."""
    c = F.col(col)
    return df.where((c < F.lit(lo)) | (c > F.lit(hi))).select(col).distinct()


def preview(df: DataFrame, n: int = 1000, where: str | Column | None = None) -> DataFrame:
    """Up to ``n`` rows passing ``where`` (any rows; which ones is left open)."""
    out = df.where(where) if where is not None else df
    return out.limit(n)


def sorted_report(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Sort ascending by the given columns, NULL first."""
    return df.orderBy(*[F.asc_nulls_first(c) for c in cols])
