"""Ranking without funnelling a whole group (or the whole table) into one task.

``rank = 1 + number of rows in the same group with a strictly greater value``.

A window ``rank() OVER (PARTITION BY g ORDER BY v DESC)`` sorts each group inside one task,
which breaks down when a group is huge (a handful of categories over millions of products,
or a global ranking). Here the values of each group are cut into value ranges at
approximate percentiles; rows are ranked inside (group, range) with an ordinary window, and
the count of rows in higher ranges of the same group is added. Equal values always fall in
the same range, so ties are exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


RANGES_PER_GROUP = 64


def rank_desc(
    df: DataFrame,
    value: str,
    groups: Sequence[str] = (),
    name: str = "rank",
    ranges: int = RANGES_PER_GROUP,
) -> DataFrame:
    """Add ``name``: 1 + rows of the same group (NULL is a group) with a greater ``value``.

    Rows are first collapsed to distinct (group, value) pairs with their counts, so a value
    shared by a huge number of rows costs one row. Rows with a NULL value rank after all
    others within their group and tie with each other.
    """
    gs = [f"_g{i}" for i in range(len(groups))]
    distinct = df.groupBy(*[F.col(g).alias(a) for g, a in zip(groups, gs)], F.col(value).alias("_v")).count()
    probs = [i / ranges for i in range(1, ranges)]
    cut_points = F.percentile_approx(F.col("_v").cast("double"), probs, 1000).alias("_cuts")
    # Per group: ascending cut points. Only their consistency matters, not their accuracy:
    # equal values always land in the same range.
    if gs:
        cuts = distinct.groupBy(*gs).agg(cut_points).select(*[F.col(a).alias(a + "c") for a in gs], "_cuts")
        tagged = distinct.join(cuts, [F.col(a).eqNullSafe(F.col(a + "c")) for a in gs], "left")
    else:
        # One global list of at most ``ranges`` cut points, inlined as a literal array.
        points = distinct.agg(cut_points).first()["_cuts"] or []
        tagged = distinct.withColumn("_cuts", F.array(*[F.lit(float(p)) for p in points]).cast("array<double>"))
    v = F.col("_v").cast("double")
    rng = F.when(v.isNull(), F.lit(-1)).otherwise(
        F.size(F.filter(F.coalesce(F.col("_cuts"), F.array()), lambda c: c < v))
    )
    tagged = tagged.select(*gs, "_v", "count", rng.alias("_range"))
    keys = gs + ["_range"]
    # One row per (group, range), at most ``ranges`` per group: rows in higher ranges.
    per_range = tagged.groupBy(*keys).agg(F.sum("count").alias("_n"))
    higher = Window.partitionBy(*gs).orderBy(F.desc("_range")).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_range.select(
        *[F.col(k).alias(k + "o") for k in keys], F.coalesce(F.sum("_n").over(higher), F.lit(0)).alias("_above")
    )
    # Within a range, distinct values in descending order: rows with greater values precede.
    before = Window.partitionBy(*keys).orderBy(F.desc_nulls_last("_v")).rowsBetween(Window.unboundedPreceding, -1)
    local = tagged.select(*keys, "_v", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_local"))
    ranked = local.join(offsets, [F.col(k).eqNullSafe(F.col(k + "o")) for k in keys], "left").select(
        *[F.col(a).alias(a + "r") for a in gs], F.col("_v").alias("_vr"),
        (F.coalesce(F.col("_above"), F.lit(0)) + F.col("_local") + 1).cast("int").alias(name),
    )
    match = [F.col(g).eqNullSafe(F.col(a + "r")) for g, a in zip(groups, gs)] + [F.col(value).eqNullSafe(F.col("_vr"))]
    return df.join(ranked, match, "left").select(*df.columns, name)


def top_k_with_ties(df: DataFrame, value: str, k: int, name: str = "rank") -> DataFrame:
    """Rows whose rank (1 + rows with a strictly greater ``value``) is at most ``k``.

    A distributed top-k finds the k-th largest value; only rows at or above it are kept,
    and their ranks are computed from the at most k distinct values above the threshold.
    """
    if k <= 0:
        return df.limit(0).withColumn(name, F.lit(None).cast("int"))
    top = df.where(F.col(value).isNotNull()).orderBy(F.desc(value)).limit(k)
    # Distributed top-k (each task keeps k rows); only the k-th value comes back.
    summary = top.agg(F.min(value).alias("t"), F.count(F.lit(1)).alias("n")).first()
    if summary["n"] == 0:
        kept = df.where(F.col(value).isNull())
    elif summary["n"] < k:
        # Fewer than k non-NULL values: every row ranks within k, NULL values last.
        kept = df
    else:
        kept = df.where(F.col(value) >= F.lit(summary["t"]))
    counts = kept.groupBy(value).count()
    w = Window.orderBy(F.desc_nulls_last(value)).rowsBetween(Window.unboundedPreceding, -1)
    # At most k distinct non-NULL values plus NULL: a bounded single-partition window.
    ranks = counts.select(
        F.col(value).alias("_value"),
        (F.coalesce(F.sum("count").over(w), F.lit(0)) + 1).cast("int").alias(name),
    )
    joined = kept.join(F.broadcast(ranks), F.col(value).eqNullSafe(F.col("_value")))
    return joined.where(F.col(name) <= k).select(*df.columns, name)


