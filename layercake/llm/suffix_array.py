"""Remove text that an earlier document already has, found in suffix arrays over bytes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from layercake.llm.repeats import Bytes, find_repeats


def _names(*columns: np.ndarray) -> np.ndarray:
    """Numbers from 1 that order tuples as their values do."""
    names = columns[0]
    most = int(names.max(initial=0)) + 1
    for column in columns[1:]:
        radix = int(column.max(initial=0)) + 1
        if most * radix > 2**62:
            names = np.unique(names, return_inverse=True)[1]
            most = int(names.max(initial=0)) + 1
        names, most = names * radix + column, most * radix
    return np.unique(names, return_inverse=True)[1] + 1


def suffix_array(codes: np.ndarray, depth: int, wanted: np.ndarray | None = None) -> np.ndarray:
    """Positions of ``codes`` (numbers from 1) in the order of their suffixes; all, or those ``wanted``.

    Only the first ``depth`` symbols need to be in order. Positions not divisible by three are a
    difference cover: at most two steps lead from any two positions to two of them. They are
    sorted first, by names for their first three symbols; while names repeat, the string of
    names is sorted the same way. Any other suffix is one symbol and the rank of the sampled suffix
    behind it, and both lists are merged by such keys.
    """
    n = len(codes)
    if n < 3:
        order = np.array(sorted(range(n), key=lambda i: codes[i:].tolist()), np.int64)
        return order if wanted is None else order[wanted[order]]
    s = np.concatenate([codes, np.zeros(4, np.int64)])
    sample = np.concatenate([np.arange(1, n + (n % 3 == 1), 3), np.arange(2, n, 3)])
    names = _names(s[sample], s[sample + 1], s[sample + 2])
    deeper = depth > 3 and names.max() < len(names)
    sample = sample[suffix_array(names, -(-depth // 3)) if deeper else np.argsort(names)]
    rank = np.zeros(n + 4, np.int64)
    rank[sample] = np.arange(1, len(sample) + 1)

    ranks = len(sample) + 1
    pairs = s[:-1] * (int(s.max()) + 1) + s[1:]
    if int(pairs.max()) > 2**62 // ranks:
        pairs = np.unique(pairs, return_inverse=True)[1]
    after_one = lambda p: s[p] * ranks + rank[p + 1]
    after_two = lambda p: pairs[p] * ranks + rank[p + 2]
    rest, sample = np.arange(0, n, 3), sample[sample < n]
    if wanted is not None:
        rest, sample = rest[wanted[rest]], sample[wanted[sample]]
    rest = rest[np.argsort(after_one(rest))]
    ones, twos = sample[sample % 3 == 1], sample[sample % 3 == 2]
    smaller = np.searchsorted(after_one(ones), after_one(rest)) + np.searchsorted(after_two(twos), after_two(rest))
    # Suffixes that agree beyond ``depth`` may come in any order; the slots still have to rise.
    slots = np.arange(len(rest)) + np.maximum.accumulate(smaller)
    merged = np.empty(len(rest) + len(sample), np.int64)
    free = np.ones(len(merged), bool)
    free[slots] = False
    merged[slots], merged[free] = rest, sample
    return merged


def _begin_alike(data: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """Whether each suffix begins with the same ``length`` bytes as the one before it in ``order``."""
    padded = np.concatenate([data, np.zeros(length + 8, np.uint8)])
    words = np.lib.stride_tricks.as_strided(padded[:8].view(np.uint64), (len(data) + length,), (1,))
    same = np.ones(len(order), bool)
    same[:1] = False
    for at in [*range(0, length - 8, 8), length - 8] if length >= 8 else []:
        here = words[order + at]
        same[1:] &= here[1:] == here[:-1]
    for at in range(length if length < 8 else 0):
        here = padded[order + at]
        same[1:] &= here[1:] == here[:-1]
    return same


def remove_repeated_text(docs: DataFrame, length: int, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Add ``n_symbols`` (UTF-8 bytes), ``removed`` (merged byte ranges) and ``kept`` (what remains).

    A byte goes if it lies in ``length`` consecutive bytes that also start in a document with a
    smaller id; so the first copy of a passage stays.

    Suffixes that may repeat are dealt into groups by the text near their start. Each group sorts its
    suffixes with :func:`suffix_array` and compares neighbours: those that agree in ``length``
    bytes hold the same text, and the smallest id among them keeps it.

    NULL and empty texts have no bytes. A NULL id counts as larger than all others; rows that
    repeat an id do not take text from each other. Input columns named like an output are replaced.
    """
    def decide(pieces: pa.Array, anchors: np.ndarray, piece_of: np.ndarray, ids: np.ndarray) -> np.ndarray:
        sizes = pc.binary_length(pieces).to_numpy().astype(np.int64)
        windows = sizes - length + 1
        starts = np.cumsum(windows) - windows
        holder = np.full(len(sizes), np.iinfo(np.int64).max)
        np.minimum.at(holder, piece_of, ids)
        first = np.repeat(holder, windows)
        # A text that is alone at its anchor has only its own copies to be compared with.
        _, at, texts = np.unique(anchors, return_inverse=True, return_counts=True)
        several = texts[at] > 1
        data = np.frombuffer(b"".join(pieces.filter(several).to_pylist()), np.uint8)
        if len(data):
            # Suffixes that run out of their piece are no window of any document.
            some = sizes[several]
            whole = np.arange(len(data)) - np.repeat(np.cumsum(some) - some, some) <= np.repeat(some - length, some)
            order = suffix_array(data.astype(np.int64) + 1, length, whole)
            new = np.flatnonzero(~_begin_alike(data, order, length))
            owners = np.repeat(holder, np.where(several, windows, 0))
            order = (np.cumsum(whole) - 1)[order]
            owners[order] = np.repeat(np.minimum.reduceat(owners[order], new), np.diff([*new, len(order)]))
            first[np.repeat(several, windows)] = owners
        own = windows[piece_of]
        at = np.arange(own.sum()) - np.repeat(np.cumsum(own) - own - starts[piece_of], own)
        return first[at] < np.repeat(ids, own)

    return find_repeats(docs, length, Bytes, decide, text, key)
