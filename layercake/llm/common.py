"""Expressions and helpers shared by the corpus operators."""

from __future__ import annotations

import string
import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layercake.session import checkpoint_dir, materialize

#: A token is a maximal run of characters other than ASCII white space.
TOKEN = r"[^\x20\x09-\x0D]+"


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; every other letter stays as it is."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` evaluated once, however often ``body`` refers to it."""
    return F.transform(F.array(value), body)[0]


def store(df: DataFrame) -> DataFrame:
    """Write a table to a fresh folder of the shared checkpoint folder and return it as read back.

    Unlike a checkpoint, the stored table has a known size in bytes, so the planner can tell
    whether a join may broadcast it.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark)}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def in_order(df: DataFrame, *order: str, numbered: bool = False) -> DataFrame:
    """Range-partition ``df`` by ``order`` (NULL first) and fix the result in a checkpoint.

    Adds ``part``, the number of the partition (all of part 0 sorts before all of part 1), and
    ``tie``, which orders rows that are equal in ``order``, so that a large group of equal
    rows is split across partitions as well. With ``numbered``, each part is sorted and ``nth``
    counts its rows from 0.
    """
    keys = [F.asc_nulls_first(c) for c in (*order, "tie")]
    rows = df.withColumn("tie", F.monotonically_increasing_id())
    spread = rows.orderBy(*keys) if numbered else rows.repartitionByRange(*keys)
    fixed = materialize(spread.withColumn("part", F.spark_partition_id()))
    # The upper bits of the increasing id are the number of the partition, the lower 33 count its rows.
    return fixed.withColumn("nth", F.monotonically_increasing_id().bitwiseAND(F.lit(2**33 - 1))) if numbered else fixed


def with_outputs(row: str, df: DataFrame, names: list[str], source: DataFrame) -> DataFrame:
    """The packed input row's columns followed by the outputs; an output replaces an input
    column of the same name (compared without case)."""
    taken = {n.lower() for n in names}
    kept = [F.col(row)[c].alias(c) for c in source.columns if c.lower() not in taken]
    return df.select(*kept, *names)
