"""Dimensional operators: newest record per key, validity ranges, gapless surrogate keys
and lookups.

Surrogate keys are numbered 1..N over a total order without moving every row into one
partition: the rows are range-partitioned and sorted by the order (a distributed sort),
the sorted result is checkpointed so its partitions are fixed, and each row's key is the
number of rows in earlier partitions plus its position inside its own partition.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from layercake.session import checkpoint_dir

#: Copies of one row that are made at a time.
COPIES = 10_000
#: A key is hot if it holds more than one row in this many.
HOT_SHARE = 200
#: Groups over which the rows of a hot key are dealt.
SPREAD = 64


def latest_per_key(df: DataFrame, keys: Sequence[str], newest: str, tiebreak: Sequence[str]) -> DataFrame:
    """Keep the whole row with the newest ``newest`` value per key.

    A NULL ``newest`` loses to any value; remaining ties go to the row sorting first by
    ``tiebreak`` ascending, NULL first, so the winner does not depend on partitioning.
    Spark plans this as a per-group limit on both sides of the shuffle.
    """
    w = Window.partitionBy(*keys).orderBy(
        F.desc_nulls_last(newest), *[F.asc_nulls_first(c) for c in tiebreak]
    )
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def latest_group_per_key(df: DataFrame, key: Column, newest: Sequence[str]) -> DataFrame:
    """Keep all rows of a key that share its greatest ``newest`` (several columns in order, NULL lowest).

    Rows with a NULL key all stay. Only one row per key and task is shuffled to find the greatest.
    """
    rows = df.withColumn("_key", key).withColumn("_order", F.struct(*newest))
    greatest = rows.where(F.col("_key").isNotNull()).groupBy(F.col("_key").alias("_of")).agg(F.max("_order").alias("_greatest"))
    kept = rows.join(greatest, F.col("_key") == F.col("_of"), "left").where(F.col("_key").isNull() | F.col("_order").eqNullSafe(F.col("_greatest")))
    return kept.select(*df.columns)


def derive_validity(df: DataFrame, keys: Sequence[str], start: str, tiebreak: Sequence[str], end: str) -> DataFrame:
    """Set ``end`` to the day before the next version's start within each key; the last
    version (or one followed by a NULL start) gets NULL. Versions are ordered by ``start``
    then ``tiebreak``, NULL first. ``tiebreak`` and the keys name all columns that rows may differ in.

    No key is gathered in one task. Within a key, a version that is not the last of its start date is
    followed by one of the same date, so it ends the day before its own start. Only the last of each
    date needs the next date, which comes from a summary with one row per key and start date. Equal
    rows are counted first: one of them may be the last, the others precede it.
    """
    others, group = [c for c in df.columns if c != end], [*keys, start]
    kinds = df.groupBy(*others).agg(F.count("*").alias("_copies")).withColumn("_order", F.struct(*tiebreak))
    of = {c: f"_of_{i}" for i, c in enumerate(group)}
    greatest = kinds.groupBy(*[F.col(c).alias(of[c]) for c in group]).agg(F.max("_order").alias("_greatest"))
    # A key's distinct start dates are bounded by the calendar.
    following = Window.partitionBy(*[of[c] for c in keys]).orderBy(F.asc_nulls_first(of[start]))
    dates = greatest.withColumn("_next", F.lead(of[start]).over(following))
    joined = kinds.join(dates, [F.col(c).eqNullSafe(F.col(of[c])) for c in group]).select(
        *others, "_copies", "_next", F.col("_order").eqNullSafe(F.col("_greatest")).cast("int").alias("_last"))

    def copied(rows: DataFrame) -> DataFrame:
        ends = [F.array_repeat(F.date_sub(date, 1), n) for date, n in (("_next", F.col("_last")), (start, (F.col("_copies") - F.col("_last")).cast("int")))]
        columns = df.columns if end in df.columns else [*df.columns, end]
        return rows.select(*others, F.explode(F.concat(*ends)).alias(end)).select(*columns)

    # A row with very many copies is written out by many tasks, a block of copies each.
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = joined.where(F.col("_copies") > COPIES).withColumn(
        "_block", F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((F.col("_copies") - 1) / COPIES)))).repartition(tasks, "_block")
    many = blocks.withColumn("_copies", F.least(F.lit(COPIES), F.col("_copies") - F.col("_block") * COPIES)).withColumn(
        "_last", F.when(F.col("_block") == 0, F.col("_last")).otherwise(0))
    return copied(joined.where(F.col("_copies") <= COPIES)).unionByName(copied(many))


def assign_surrogate_keys(df: DataFrame, order: Sequence[str], name: str) -> DataFrame:
    """Number all rows 1..N without gaps in ascending ``order`` (NULL first); ``name`` is
    prepended as a BIGINT column.

    Ties in ``order`` are broken arbitrarily, so pass a total order for stable keys. The
    result is evaluated once and checkpointed to the session's shared checkpoint folder,
    so it is computed here, not lazily.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    # A per-row tiebreaker after the order lets the range partitioner split a large group of
    # identical rows across partitions; their keys are interchangeable.
    ordered = df.withColumn("_tie", F.monotonically_increasing_id()).orderBy(
        *[F.asc_nulls_first(c) for c in order], "_tie"
    ).drop("_tie")
    fixed = ordered.checkpoint(eager=True)
    # One row per partition: how many rows each holds (bounded by the partition count).
    sizes = (
        fixed.groupBy(F.spark_partition_id().alias("pid")).count().orderBy("pid").collect()
    )
    offsets, running = [], 0
    for row in sizes:
        offsets.append((row.pid, running))
        running += row["count"]
    offset_df = spark.createDataFrame(offsets or [(0, 0)], "pid int, first_key bigint")
    numbered = fixed.select(
        "*",
        F.spark_partition_id().alias("_pid"),
        F.monotonically_increasing_id().alias("_mid"),
    )
    # Offsets are one row per partition, a size bounded by the partition count.
    joined = numbered.join(F.broadcast(offset_df), numbered._pid == offset_df.pid)
    position = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    key = (F.col("first_key") + position + F.lit(1)).cast("bigint")
    return joined.select(key.alias(name), *[F.col(c) for c in df.columns])


def enrich(
    base: DataFrame,
    lookups: Iterable[tuple[DataFrame, Column, Column]],
) -> DataFrame:
    """Left equi-join ``base`` to each ``(lookup, base_key, lookup_key)`` in turn.

    A miss gives NULLs and a repeated lookup key multiplies rows; nothing is deduplicated.
    """
    out = base
    for lookup, base_key, lookup_key in lookups:
        out = out.join(lookup, base_key == lookup_key, "left")
    return out


def hot_keys(df: DataFrame, keys: Sequence[Column]) -> list[list]:
    """For each key expression, the values that make up more than one row in ``HOT_SHARE``.

    One scan of the key columns finds them all: every task keeps a small list of frequent values, and the
    lists are merged. At most ``HOT_SHARE`` values of each key come back.
    """
    frequent = df.select(*[k.alias(f"k{i}") for i, k in enumerate(keys)]).agg(
        F.count("*").alias("rows"), *[F.expr(f"approx_top_k(k{i}, {HOT_SHARE}, {10 * HOT_SHARE})").alias(f"top{i}") for i in range(len(keys))]).first()
    return [[x["item"] for x in frequent[f"top{i}"] or [] if x["item"] is not None and x["count"] * HOT_SHARE > frequent["rows"]] for i in range(len(keys))]


def lookup_surrogate_keys(fact: DataFrame, dims: Iterable[tuple[DataFrame, Column, str, str | Sequence[str]]]) -> DataFrame:
    """Attach dimension surrogate keys, or other columns of the dimensions, to fact rows.

    Each entry is ``(dim, fact_key_expr, dim_key_col, attached)``: the dimension is reduced to its
    natural key and the attached column or columns before the left join, so only these travel.
    Unmatched fact rows stay, with NULLs.

    A key that a large share of the fact has in common (a reseller, a product sold everywhere) would
    fill one task of the join. The few such keys are found first. Their fact rows are dealt over
    ``SPREAD`` groups, each with a copy of the key's dimension rows; all other rows stay in group 0.
    Rows with a NULL key match nothing and are dealt out as well.
    """
    dims = list(dims)
    out = fact
    for i, ((dim, fact_key, dim_key, attached), hot) in enumerate(zip(dims, hot_keys(fact, [d[1] for d in dims]), strict=True)):
        dealt = F.pmod(F.monotonically_increasing_id(), F.lit(SPREAD)).cast("int")
        spread = lambda key: key.isin(hot) if hot else F.lit(False)
        everywhere = F.sequence(F.lit(0), F.when(spread(F.col(dim_key)), SPREAD - 1).otherwise(0))
        slim = dim.select(F.col(dim_key).alias("_nat"), F.explode(everywhere).alias("_copy"), *([attached] if isinstance(attached, str) else attached))
        out = out.withColumn("_key", fact_key).withColumn("_group", F.when(F.col("_key").isNull() | spread(F.col("_key")), dealt).otherwise(0))
        out = out.join(slim, (F.col("_key") == F.col("_nat")) & (F.col("_group") == F.col("_copy")), "left").drop("_key", "_group", "_nat", "_copy")
    return out
