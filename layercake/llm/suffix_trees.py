"""Remove passages that occur more than once, found in suffix trees over words."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from layercake.llm.repeats import Words, find_repeats


def tree_nodes(codes: np.ndarray, depth: int) -> np.ndarray:
    """For every suffix of ``codes``, the node of the suffix tree on its path at ``depth``.

    Nodes are numbers; two suffixes share one if and only if they begin with the same ``depth``
    symbols. The tree grows downwards: the node at depth 2n follows from those at depth n here and n
    symbols on. Suffixes shorter than ``depth`` are left out.
    """
    nodes = np.unique(codes, return_inverse=True)[1]
    reached = 1
    while reached < depth:
        step = min(reached, depth - reached)
        nodes = np.unique(nodes[:-step] * (int(nodes.max(initial=0)) + 1) + nodes[step:], return_inverse=True)[1]
        reached += step
    return nodes


def remove_repeated_passages(docs: DataFrame, length: int, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Add ``n_symbols`` (words), ``removed`` (merged word ranges) and ``kept`` (what remains, as UTF-8).

    A word goes if it lies in ``length`` consecutive words that also start anywhere else, in the
    same document or another; so every copy of a passage goes.

    Suffixes are split into groups that fit a task by the rarest-hashing words near their
    start. Each group builds its subtree down to ``length`` words. A node at that depth with two
    or more suffixes below is internal: its path is a repeated passage.

    NULL and empty texts have no words. Repeated rows are copies of each other. Input columns
    named like an output are replaced.
    """
    def decide(pieces: pa.Array, _anchors: np.ndarray, piece_of: np.ndarray, _ids: np.ndarray) -> np.ndarray:
        symbols = Words.split(pieces.cast(pa.large_string()))
        nodes, sizes = tree_nodes(Words.codes(symbols), length), symbols.sizes
        windows = sizes - length + 1
        first = np.cumsum(sizes) - sizes
        at = np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows - first, windows)
        # Suffixes below each node, counting every occurrence of a piece.
        below = np.bincount(nodes[at], np.repeat(np.bincount(piece_of, minlength=len(sizes)), windows))
        internal = below[nodes[at]] > 1
        starts = np.cumsum(windows) - windows
        own = windows[piece_of]
        return internal[np.arange(own.sum()) - np.repeat(np.cumsum(own) - own - starts[piece_of], own)]

    return find_repeats(docs, length, Words, decide, text, key)
