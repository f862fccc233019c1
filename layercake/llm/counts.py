"""Sum counts of hashed items over the parts of a corpus, and hand every part its items' totals.

A part sends its hashes in blocks, one for each range of hashes; a range is summed in one task. Only
the totals come back, in the order in which the part sent its hashes, so a hash travels once.
A part sends each hash at most once, so that a very common item weighs no more than any other.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

#: Counts are packed: most are small, and take one or two bytes instead of eight.
COUNTS = "range long, part int, hashes array<long>, n binary"
#: Hashes lose their upper half within a range. Half the size, for uses where a rare mix-up does no harm.
SHORT_COUNTS = "range long, part int, hashes array<int>, n array<long>"


def lists(values: np.ndarray, begins: np.ndarray) -> pa.ListArray:
    """Consecutive values cut into lists that start at ``begins``."""
    return pa.ListArray.from_arrays(np.append(begins, len(values)).astype(np.int32), values)


def _packed(values: np.ndarray, begins: np.ndarray) -> pa.Array:
    """Blocks of counts as bytes: the width of a number, then the numbers in that width."""
    blocks = [b.astype(np.min_scalar_type(int(b.max()))) for b in np.split(values, begins[1:])] if len(begins) else []
    return pa.array([bytes([b.itemsize]) + b.tobytes() for b in blocks], pa.binary())


def _unpacked(blocks: pa.ChunkedArray) -> np.ndarray:
    """The numbers of all blocks, one after the other."""
    if not pa.types.is_binary(blocks.type):
        return pc.list_flatten(blocks.combine_chunks()).to_numpy()
    return np.concatenate([np.zeros(0, np.int64), *(np.frombuffer(b, f"u{b[0]}", offset=1).astype(np.int64) for b in blocks.to_pylist())])


def counted(hashes: np.ndarray, n: np.ndarray, part: int, ranges: int, short: bool = False) -> pa.Table:
    """The distinct hashes (unsigned) of one part with their counts, as rows of ``COUNTS`` or ``SHORT_COUNTS``."""
    order = np.argsort(hashes)
    found, begins = np.unique((hashes[order] >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32), return_index=True)
    return pa.table({
        "range": found.astype(np.int64), "part": np.full(len(found), part, np.int32),
        "hashes": lists(hashes[order].astype(np.int32 if short else np.int64), begins), "n": (lists if short else _packed)(n[order], begins)})


def _sum_range(group: pa.Table) -> pa.Table:
    sent = group["hashes"].combine_chunks()
    hashes, at = np.unique(pc.list_flatten(sent).to_numpy(), return_inverse=True)
    totals = np.bincount(at, _unpacked(group["n"]), len(hashes)).astype(np.int64)[at]
    sizes = pc.list_value_length(sent).to_numpy()
    back = _packed if pa.types.is_binary(group["n"].type) else lists
    return pa.table({"part": group["part"], "range": group["range"], "totals": back(totals, np.cumsum(sizes) - sizes)})


def sum_over_parts(counts: DataFrame) -> DataFrame:
    """For each row of ``COUNTS``: its ``part``, ``range`` and the ``totals`` of its hashes over all parts."""
    return counts.groupBy("range").applyInArrow(_sum_range, f"part int, range long, totals {counts.schema['n'].dataType.simpleString()}")


def in_order_of(hashes: np.ndarray, totals: pa.Table) -> np.ndarray:
    """The totals of one part, in the order of the hashes that it gave to :func:`counted`."""
    found = np.empty(len(hashes), np.int64)
    if len(hashes):
        found[np.argsort(hashes)] = _unpacked(totals.sort_by("range")["totals"])
    return found
