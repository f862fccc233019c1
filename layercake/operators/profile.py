"""Table profiling: one aggregate scan per table, whatever the number of columns."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from layercake import schemas as S
from layercake.schemas import TEXT_LIMIT

# Size of the distinct-count sketch (2^14 buckets): relative standard error about 0.8%, so an
# estimate beyond 5% of the exact count is a six-sigma event. The sketch is one compact
# binary buffer, cheap to merge across tasks.
SKETCH_LG_K = 14


def column_profile(df: DataFrame, table_name: str, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """(table_name, column_name, rows, nulls, approx_distinct, max_length) per column.

    Row and NULL counts are exact; distinct values come from a HyperLogLog sketch; text
    length is in Unicode code points (NULL for non-text or all-NULL columns). The table is
    scanned once: every row is unpivoted into one cell per column (its 64-bit value hash,
    length and NULL flag) and the cells are aggregated per column name, partially on every
    task, so only one sketch per column and task crosses the shuffle.
    """
    fields = df.schema.fields
    if not fields:
        return df.sparkSession.createDataFrame(
            [], "table_name string, column_name string, rows bigint, nulls bigint, approx_distinct bigint, max_length int"
        )
    cells = F.array(*[
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.when(F.col(f.name).isNotNull(), F.xxhash64(F.col(f.name))).alias("h"),
            (F.length(F.col(f.name)) if isinstance(f.dataType, T.StringType) else F.lit(None).cast("int")).alias("len"),
        )
        for f in fields
    ])
    long = df.select(F.explode(cells).alias("_c")).select("_c.*")
    per_column = long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("h").isNull()).alias("nulls"),
        F.hll_sketch_estimate(F.hll_sketch_agg("h", lg_k)).alias("approx_distinct"),
        F.max("len").alias("max_length"),
    )
    # Every column of the table is listed even when the table is empty.
    names = df.sparkSession.createDataFrame([(f.name,) for f in fields], "column_name string")
    # Each row gives one cell per column, so a column's cell count is the table's row count.
    return names.join(F.broadcast(per_column), "column_name", "left").select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.col("nulls"), F.lit(0)).cast("bigint").alias("nulls"),
        F.coalesce(F.col("approx_distinct"), F.lit(0)).cast("bigint").alias("approx_distinct"),
        F.col("max_length").cast("int").alias("max_length"),
    )


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, [column_profile(df, name) for name, df in tables.items()])


def overlong_values(df: DataFrame, table_name: str, limit: int = TEXT_LIMIT) -> DataFrame:
    """One row per non-NULL text value longer than ``limit`` code points, in one scan.

    Output: table_name, column_name, value, length. Repeated rows give repeated results.
    """
    texts = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    schema = "table_name string, column_name string, value string, length int"
    if not texts:
        return df.sparkSession.createDataFrame([], schema)
    cells = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"), F.length(F.col(c)).alias("length"))
        for c in texts
    ])
    long_cells = F.filter(cells, lambda x: x["length"] > limit)
    return df.where(reduce(lambda a, b: a | b, [F.length(F.col(c)) > limit for c in texts])).select(
        F.explode(long_cells).alias("_c")
    ).select(F.lit(table_name).alias("table_name"), "_c.column_name", "_c.value", F.col("_c.length").cast("int").alias("length"))


def overlong_in_tables(tables: Mapping[str, DataFrame], limit: int = TEXT_LIMIT) -> DataFrame:
    return reduce(DataFrame.unionByName, [overlong_values(df, name, limit) for name, df in tables.items()])


# Expected-result SQL (DuckDB dialect) of ``overlong_in_tables`` over the bronze tables as views.
OVERLONG_VALUES_SQL = "\nUNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{f.name}' AS column_name, {f.name} AS value, "
    f"CAST(length({f.name}) AS INTEGER) AS length FROM {table} WHERE length({f.name}) > {TEXT_LIMIT}"
    for table, schema in S.BRONZE.items()
    for f in schema.fields
    if isinstance(f.dataType, T.StringType)
)
