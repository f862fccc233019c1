"""Cut a corpus into contiguous shards of nearly equal bytes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from layercake.llm.common import in_order, with_outputs


def text_bytes(text: str = "text") -> Column:
    """Bytes a document takes in a shard: its UTF-8 text (NULL: none) and one separator."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint") + 1


def shard_by_bytes(docs: DataFrame, shards: int, size: Column | None = None, order: str = "doc_id") -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (0, 1, 2, ... within the shard).

    Documents are laid end to end in ascending ``order`` and the line is cut at equal
    distances; a document belongs to the shard that holds its middle byte, so a shard misses
    its share by less than one document at either end. Each partition contributes one total;
    the prefix sum of the totals places the partition on the line. Only sizes are summed up to find
    where each shard begins. Whole documents are shuffled once, to put them in order.

    NULL ids come first, repeated ids stay separate rows, an empty table gives an empty
    table, and input columns named ``shard`` or ``slot`` are replaced.
    """
    size = text_bytes() if size is None else size
    rows = docs.select(F.struct("*").alias("row"), F.col(order).alias("key"), size.alias("size"))
    placed = in_order(rows, "key", numbered=True)

    # One row per partition, so the window without a partition key stays small.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    offsets = placed.groupBy("part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")).select(
        "part",
        F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("first_byte"),
        F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("first_row"),
        F.sum("bytes").over(everything).alias("total"),
    )
    before = Window.partitionBy("part").orderBy("nth").rowsBetween(Window.unboundedPreceding, -1)
    line = placed.select("part", "nth", "size").withColumn("ahead", F.coalesce(F.sum("size").over(before), F.lit(0)))
    middle = (F.col("first_byte") + F.col("ahead")) * 2 + F.col("size")
    number = F.col("first_row") + F.col("nth")
    shard = F.least(F.lit(shards - 1), F.floor(middle * shards / (F.col("total") * 2))).cast("int")
    starts = line.join(F.broadcast(offsets), "part").groupBy(shard.alias("shard")).agg(F.min(number).alias("start"))
    # One row per shard; the last one has no end.
    ranges = starts.withColumn("stop", F.lead("start").over(Window.orderBy("shard")))

    out = placed.select("row", "part", "nth").join(F.broadcast(offsets), "part").select("row", number.alias("number")).join(
        F.broadcast(ranges), (F.col("number") >= F.col("start")) & (F.col("stop").isNull() | (F.col("number") < F.col("stop"))))
    return with_outputs("row", out.withColumn("slot", F.col("number") - F.col("start")), ["shard", "slot"], docs)
