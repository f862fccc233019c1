"""Reading the bronze tables of a source folder with their declared schemas."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layercake import schemas as S


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with the declared bronze schema (never inferred)."""
    return spark.read.schema(S.BRONZE[name]).parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_bronze(spark: SparkSession, folder: str, names: Iterable[str] | None = None) -> dict[str, DataFrame]:
    """The bronze tables of a folder, by name (all six unless ``names`` is given)."""
    return {n: read_table(spark, folder, n) for n in (names or S.BRONZE)}


def source_id(spark: SparkSession, folder: str) -> str:
    """A name for the present state of a folder's bronze tables, from their files' paths, sizes and times.

    The files are listed, not read.
    """
    files = spark.read.format("binaryFile").load([f"{folder.rstrip('/')}/{name}.parquet" for name in S.BRONZE])
    one = F.xxhash64("path", "length", F.unix_micros("modificationTime"))
    count, mixed = files.select(one.alias("h")).agg(F.count("h"), F.bit_xor("h")).first()
    return f"{count}-{mixed or 0:x}".replace("--", "-0")
