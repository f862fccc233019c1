"""Drop lines that an earlier document already has.

What to keep is found without moving text: every line travels as a hash, and the answer comes back as one
small bitmap for each document that loses lines.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from layercake.llm.common import ascii_lower, store, with_outputs

#: ASCII white space, which does not count at either end of a line.
WHITE = " \t\n\x0b\x0c\r"
#: Marks the rows that describe a partition's first and last run of equal lines.
FIRST_RUN, LAST_RUN = -2, -1
SEEN = "part int, high long, low long, doc long, version long, line int, continued boolean"


def line_key(line: Column) -> Column:
    """What makes two lines equal: the line without outer white space, A-Z in lower case."""
    bare = F.trim(line, F.lit(WHITE))
    # Lower-casing pure ASCII touches A-Z only, and is much faster than a translation.
    return F.when(F.octet_length(bare) == F.length(bare), F.lower(bare)).otherwise(ascii_lower(bare))


def _identity(text: str, key: str) -> list[Column]:
    """A document's id (NULL: after all others) and its text's hash. Rows equal in both have equal answers."""
    return [F.coalesce(F.col(key).cast("long"), F.lit(2**63 - 1)).alias("doc"), F.xxhash64(text).alias("version")]


def _later_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stream one sorted partition and pass on the lines whose first holder is another document.

    Lines of the partition's first run may have begun in an earlier partition, so all of them are
    passed on as ``continued``, to be settled with the summaries of the two outer runs.
    """
    part = TaskContext.get().partitionId()
    schema = pa.schema([("part", pa.int32()), *((c, pa.int64()) for c in ("high", "low", "doc", "version")), ("line", pa.int32()), ("continued", pa.bool_())])
    first = run = None  # hash and first document of the first and of the current run
    for batch in batches:
        high, low, doc = (batch[c].to_numpy() for c in ("high", "low", "doc"))
        if not len(doc):
            continue
        new = np.concatenate([[run is None or (high[0], low[0]) != run[:2]], (high[1:] != high[:-1]) | (low[1:] != low[:-1])])
        starts = np.flatnonzero(new)
        holders = np.concatenate([[run[2] if run else 0], doc[starts]])[np.cumsum(new)]
        first = first or (high[0], low[0], doc[0])
        continued = (high == first[0]) & (low == first[1])
        run = (high[-1], low[-1], holders[-1])
        out = continued | (doc != holders)
        n = int(out.sum())
        if n:
            empty = pa.nulls(n, pa.int64())
            yield pa.record_batch([
                pa.array(np.full(n, part, np.int32)), empty, empty, pa.array(doc[out]), pa.array(batch["version"].to_numpy()[out]),
                pa.array(batch["line"].to_numpy()[out]), pa.array(continued[out])], schema=schema)
    if first:
        ends = [{"part": part, "high": int(h), "low": int(w), "doc": int(d), "line": kind} for kind, (h, w, d) in ((FIRST_RUN, first), (LAST_RUN, run))]
        yield pa.RecordBatch.from_pylist(ends, schema)


@F.pandas_udf(T.StructType().add("n_dropped", T.LongType()).add("keep", T.BinaryType()))
def _keep_bitmap(dropped: pd.Series) -> pd.DataFrame:
    """Line numbers to drop as their count and a compressed bitmap."""
    counts, maps = [], []
    for lines in dropped:
        keep = np.ones(int(max(lines)) // 8 * 8 + 8, bool)  # whole bytes
        keep[lines] = False
        counts.append(len(keep) - int(keep.sum()))
        maps.append(zlib.compress(np.packbits(keep, bitorder="little").tobytes()))
    return pd.DataFrame({"n_dropped": counts, "keep": maps})


def keeps(bitmap: bytes, n_lines: int) -> np.ndarray:
    """Whether each of a document's lines stays. Lines beyond the end of the bitmap do."""
    bits = np.unpackbits(np.frombuffer(zlib.decompress(bitmap), np.uint8), bitorder="little").astype(bool)[:n_lines]
    return np.concatenate([bits, np.ones(n_lines - len(bits), bool)])


@F.pandas_udf(T.StringType())
def kept_lines(text: pd.Series, keep: pd.Series) -> pd.Series:
    """The lines of a text that its bitmap keeps; NULL where there is no bitmap."""
    def apply(text: str, keep: bytes) -> str:
        lines = text.split("\n")
        return "\n".join(line for line, stays in zip(lines, keeps(keep, len(lines)), strict=True) if stays)

    return pd.Series([None if k is None else apply(t, k) for t, k in zip(text, keep, strict=True)], dtype=object)


def line_bitmaps(docs: DataFrame, shortest: int, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row for each document that loses lines: ``doc``, ``version``, ``n_dropped`` and ``keep``.

    All lines are sorted by hash, then document and position, over range partitions. Because the
    document is part of the order, a very common line spreads over as many partitions as it needs. Each
    partition is streamed once. A run of equal lines that crosses partitions is settled by the
    summaries of the partitions, two rows each.
    """
    lines = docs.select(*_identity(text, key), F.posexplode(F.split(text, "\n", -1)).alias("line", "value"))
    long_enough = F.length(F.trim("value", F.lit(WHITE))) >= shortest
    same = line_key(F.col("value"))
    # Two 64-bit hashes with different seeds: no two different lines of any corpus share both.
    hashed = lines.where(long_enough).select(F.xxhash64(same).alias("high"), F.xxhash64(F.lit(1), same).alias("low"), "doc", "version", "line")
    order = ["high", "low", "doc", "version", "line"]
    seen = store(hashed.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_later_copies, SEEN))

    # A run that crosses partitions ends the first partition it touches, which knows its first document.
    begun = seen.where(F.col("line") == LAST_RUN).groupBy("high", "low").agg(F.min_by("doc", "part").alias("holder"))
    heads = seen.where(F.col("line") == FIRST_RUN).join(begun, ["high", "low"], "left").select("part", F.coalesce("holder", "doc").alias("holder"))
    # One row per partition.
    settled = seen.where(F.col("line") >= 0).join(F.broadcast(heads), "part").where(~F.col("continued") | (F.col("doc") != F.col("holder")))
    grouped = settled.groupBy("doc", "version").agg(F.collect_list("line").alias("lines"))
    return grouped.select("doc", "version", _keep_bitmap("lines").alias("found")).select("doc", "version", "found.*")


def drop_repeated_lines(docs: DataFrame, shortest: int = 10, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Add ``n_lines``, ``n_dropped``, ``keep`` (bitmap, NULL if every line stays) and ``kept`` (the text that stays).

    Lines are equal if they are so without outer ASCII white space and with A-Z in lower case. A line of
    ``shortest`` characters or more that several documents hold stays in the document with the
    smallest id only, there as often as it occurs.

    NULL and empty texts have one empty line, which stays. A NULL id counts as larger than all others; rows
    that repeat an id count as one document and take no lines from each other. Texts may be of any length.
    An empty table gives an empty table, and input columns named like an output are replaced.
    """
    bitmaps = store(line_bitmaps(docs, shortest, text, key))
    rows = docs.select(F.struct("*").alias("row"), *_identity(text, key))
    found = rows.join(bitmaps, ["doc", "version"], "left").withColumn("value", F.coalesce(F.col("row")[text], F.lit(""))).select(
        "row", F.size(F.split("value", "\n", -1)).cast("long").alias("n_lines"), F.coalesce("n_dropped", F.lit(0)).cast("long").alias("n_dropped"), "keep",
        # Only texts that lose lines are handed to Python.
        F.coalesce(kept_lines(F.when(F.col("keep").isNotNull(), F.col("value")), "keep"), "value").alias("kept"))
    return with_outputs("row", found, ["n_lines", "n_dropped", "keep", "kept"], docs)
