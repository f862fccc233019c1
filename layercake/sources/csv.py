"""Reading extract files from storage as numbered lines.

The lines have the form of a landed delivery (``file_name, landed_at, line_no, line``), so files
and landed lines go through one set of rules in :mod:`layercake.sources.landed`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def extract_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Every line of the files at ``paths`` (files, folders or globs) with its 1-based number.

    Lines end at a line feed only; a lone carriage return is data. Large files are read in
    splits: a line's number is its place in the split plus the lines of the file's earlier splits.
    """
    text = spark.read.option("lineSep", "\n").text(paths).select(
        F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_modification_time").alias("landed_at"),
        F.col("_metadata.file_block_start").alias("split"), F.monotonically_increasing_id().alias("place"), F.col("value").alias("line"))
    earlier = Window.partitionBy("file_name").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = text.groupBy("file_name", "split").agg(F.min("place").alias("first"), F.count("*").alias("lines")).select(
        "file_name", "split", "first", F.coalesce(F.sum("lines").over(earlier), F.lit(0)).alias("before"))
    return text.join(splits, ["file_name", "split"]).select(
        "file_name", "landed_at", (F.col("before") + F.col("place") - F.col("first") + 1).alias("line_no"), "line")
