"""Find windows of fixed length that occur more than once in a corpus.

The windows of a document are dealt out by their anchors. The anchor of a window is the smallest
hash among its short runs of symbols, together with the symbols beside it that all windows on that side
hold. So equal windows have equal anchors wherever they stand, and a common phrase alone makes no anchor.
Neighbouring windows with one anchor travel together as a piece of text. Anchors that the corpus
holds only once are dropped first; they cannot belong to a repeated window.

A *unit* says what the symbols are: words (:class:`Words`) or bytes (:class:`Bytes`).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layercake.llm.common import with_outputs
from layercake.llm.counts import SHORT_COUNTS, counted, in_order_of, lists, sum_over_parts

#: Text bytes handled by one task at a time.
PART_BYTES = 4_000_000
#: Pieces travel in blocks, one for each pair of part and bucket of anchors. A part sends each distinct piece
#: once (``anchors``, ``sizes`` and the compressed ``texts``); the other lists hold its occurrences.
BLOCKS = ("bucket int, part int, anchors array<int>, sizes array<int>, texts binary, "
          "piece array<int>, nth array<int>, start array<int>, doc array<long>")
#: Symbols whose anchors are looked for at a time, whole texts at least.
CHUNK = 400_000


@dataclass
class Symbols:
    """Bytes of some texts end to end, where each symbol starts and stops in them, and the number of
    symbols of each text."""

    data: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    sizes: np.ndarray


class Words:
    """Runs of characters other than ASCII white space."""

    run = 4  # symbols in an anchor
    between = b" "

    @staticmethod
    def split(texts: pa.Array) -> Symbols:
        words = pc.ascii_split_whitespace(pc.fill_null(texts.cast(pa.large_string()), ""))
        joined = pc.ascii_trim(pc.binary_join(words, pa.scalar(" ", pa.large_string())), " ")
        filled = pc.greater(pc.binary_length(joined), 0)
        data = np.frombuffer(b"".join(t + b" " for t in joined.filter(filled).cast(pa.large_binary()).to_pylist()), np.uint8)
        stops = np.flatnonzero(data == 32)
        sizes = np.where(filled, pc.count_substring(joined, " ").to_numpy() + 1, 0)
        return Symbols(data, np.concatenate([[0], stops + 1])[: len(stops)], stops, sizes)

    @staticmethod
    def codes(s: Symbols) -> np.ndarray:
        """A hash of each word: its bytes, and the space behind it, weighted by place."""
        if not len(s.starts):
            return np.zeros(0, np.uint64)
        lengths = s.stops - s.starts + 1
        place = np.arange(1, lengths.max() + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        place = (place ^ place >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9) | np.uint64(1)
        weights = place[np.arange(len(s.data)) - np.repeat(s.starts, lengths)]
        total = np.add.reduceat(weights * (s.data + np.uint64(1)), s.starts)
        return total ^ total >> np.uint64(31)


class Bytes:
    """The bytes of the UTF-8 text."""

    run = 16
    between = b""

    @staticmethod
    def split(texts: pa.Array) -> Symbols:
        texts = pc.fill_null(texts.cast(pa.large_string()), "").cast(pa.large_binary())
        data = np.frombuffer(b"".join(texts.to_pylist()), np.uint8)
        at = np.arange(len(data) + 1)
        return Symbols(data, at[:-1], at[1:], pc.binary_length(texts).to_numpy())

    @staticmethod
    def codes(s: Symbols) -> np.ndarray:
        return s.data


def anchored_pieces(codes: np.ndarray, sizes: np.ndarray, length: int, run: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and last window start of every piece, and its anchor's hash. ``run`` is a power of two."""
    grams, width = codes.astype(np.uint64) + np.uint64(1), 1
    while width < run:
        grams = grams[:-width] * np.uint64(0x9E3779B97F4A7C15 + 2 * width) + grams[width:] if len(grams) > width else grams[:0]
        grams ^= grams >> np.uint64(29)
        width *= 2
    grams = (grams * np.uint64(0xBF58476D1CE4E5B9)) ^ (grams >> np.uint64(32))
    window = length - run + 1
    if len(grams) < window:
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),)
    # Smallest hash among 1, 2, 4, ... runs from each position on, with its place in the lower half;
    # the left one if equal.
    least, width = grams >> np.uint64(32) << np.uint64(32) | np.arange(len(grams), dtype=np.uint64), 1
    while width < window:
        step = min(width, window - width)
        least = np.minimum(least[step:], least[:-step])
        width += step
    place = least.astype(np.uint32)
    ends = np.cumsum(sizes)
    starts = np.arange(len(least))
    owner = np.repeat(np.arange(len(sizes)), sizes)[: len(least)]
    inside = starts + length <= ends[owner]
    change = np.flatnonzero(inside & np.concatenate([[True], (place[1:] != place[:-1]) | (owner[1:] != owner[:-1])]))
    stop = np.flatnonzero(inside & np.concatenate([(place[1:] != place[:-1]) | (owner[1:] != owner[:-1]) | ~inside[1:], [True]]))
    # A window has about half its length before its run or behind it. The symbols there are the same in all such
    # windows of the piece, so they belong to the anchor.
    at, half = place[change].astype(np.int64), (length - run + 1) // 2
    before, behind = change <= at - half, stop > at - half
    first = np.concatenate([change[before], np.maximum(change, at - half + 1)[behind]])
    last = np.concatenate([np.minimum(stop, at - half)[before], stop[behind]])
    anchor = [_stretch(grams, (at - half)[before], half + run, run), _stretch(grams, at[behind], length - half + 1, run)]
    return first, last, np.concatenate(anchor)


def _stretch(grams: np.ndarray, begin: np.ndarray, length: int, run: int) -> np.ndarray:
    """A hash of the ``length`` symbols from each ``begin`` on, made of the hashes of runs that cover them."""
    total = np.zeros(len(begin), np.uint64)
    for step in [*range(0, length - run, run), length - run]:
        total = (total ^ total >> np.uint64(31)) * np.uint64(0x9E3779B97F4A7C15) + grams[begin + step]
    return (total ^ total >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)


def _chunks(texts: pa.Array, unit) -> Iterator[tuple[slice, Symbols]]:
    """The texts in chunks of bounded size, each with its place among them."""
    sizes = pc.fill_null(pc.binary_length(texts.cast(pa.large_string())), 0).to_numpy()
    group = np.cumsum(sizes) // CHUNK
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(texts)]
    for a, b in zip(cuts, cuts[1:], strict=False):
        if b > a:
            yield slice(a, b), unit.split(texts[a:b])


def find_repeats(docs: DataFrame, length: int, unit, decide: Callable[[pa.Array, np.ndarray, np.ndarray, np.ndarray], np.ndarray],
                 text: str = "text", key: str = "doc_id") -> DataFrame:
    """Add ``n_symbols``, ``removed`` (merged symbol ranges as ``start``, ``stop``) and ``kept`` (the text's
    bytes without them; words are joined by single spaces) to every document.

    ``decide(pieces, anchors, piece_of, docs)`` looks at the pieces of one group: the distinct texts with
    their anchors, and for every occurrence its text's number and its document's id. Equal windows
    lie in texts of one anchor, and no text holds a window twice. It returns, for all windows of
    the first occurrence, then of the second and so on, whether the window is to go.
    """
    parts = 1 + (docs.agg(F.sum(F.octet_length(text))).first()[0] or 0) // PART_BYTES
    uid = F.xxhash64(key, text)
    # Every step below reads these same rows, so the texts are shuffled once.
    rows = docs.select(
        F.pmod(uid, F.lit(parts)).cast("int").alias("part"), F.struct("*").alias("row"), uid.alias("uid"),
        F.coalesce(F.col(key).cast("long"), F.lit(2**63 - 1)).alias("doc")).groupBy("part")

    def pieces_of(group: pa.Table) -> Iterator[tuple]:
        for place, s in _chunks(group["row"].combine_chunks().field(text), unit):
            yield place, s, anchored_pieces(unit.codes(s), s.sizes, length, unit.run)

    def count_anchors(group: pa.Table) -> pa.Table:
        found = [anchor for _, _, (_, _, anchor) in pieces_of(group)]
        anchors, n = np.unique(np.concatenate([*found, np.zeros(0, np.uint64)]), return_counts=True)
        return counted(anchors, n, group["part"][0].as_py(), parts, short=True)

    # An anchor that is taken for a shared one only sends a piece too many.
    totals = sum_over_parts(rows.applyInArrow(count_anchors, SHORT_COUNTS))

    def cut_pieces(group: pa.Table, totals: pa.Table) -> pa.Table:
        found, out = list(pieces_of(group)), []
        anchors, at = np.unique(np.concatenate([*(anchor for _, _, (_, _, anchor) in found), np.zeros(0, np.uint64)]), return_inverse=True)
        shared = (in_order_of(anchors, totals) > 1)[at]
        nth, doc = _numbered(group["uid"]), group["doc"].to_numpy()
        for place, s, (a, b, anchor) in found:
            use, shared = shared[: len(a)], shared[len(a) :]
            a, b, anchor = a[use], b[use], anchor[use]
            ends = np.cumsum(s.sizes)
            owner = np.searchsorted(ends, a, side="right")
            raw = s.data.tobytes()
            pieces = [raw[x:y] for x, y in zip(s.starts[a].tolist(), s.stops[b + length - 1].tolist(), strict=True)]
            out.append(pa.table({
                "anchor": anchor.astype(np.int32), "piece": pa.array(pieces, pa.binary()),
                "nth": nth[place][owner], "start": (a - (ends - s.sizes)[owner]).astype(np.int32), "doc": doc[place][owner]}))
        return _pack(pa.concat_tables(out), group["part"][0].as_py(), parts) if out else _no_blocks()

    blocks = rows.cogroup(totals.groupBy("part")).applyInArrow(cut_pieces, BLOCKS)

    def judge(group: pa.Table) -> pa.Table:
        pieces, anchors, seen = _unpack(group)
        piece_of = seen["piece"].to_numpy()
        windows = _window_counts(pieces, unit, length)[piece_of]
        gone = decide(pieces, anchors, piece_of, seen["doc"].to_numpy())
        # Runs of windows to go, each within one piece.
        owner = np.repeat(np.arange(len(windows)), windows)
        nth = np.arange(len(owner)) - (np.cumsum(windows) - windows)[owner]
        new = np.concatenate([[True], owner[1:] != owner[:-1]])
        first = np.flatnonzero(gone & (new | ~np.concatenate([[False], gone[:-1]])))
        last = np.flatnonzero(gone & (np.concatenate([new[1:], [True]]) | ~np.concatenate([gone[1:], [False]])))
        begin, part, text_no = (seen[c].to_numpy()[owner[first]] for c in ("start", "part", "nth"))
        order = np.argsort(part, kind="stable")
        found, begins = np.unique(part[order], return_index=True)
        runs = {"nth": text_no, "start": (begin + nth[first]).astype(np.int32), "stop": (begin + nth[last] + length).astype(np.int32)}
        return pa.table({"part": found, **{c: lists(v[order], begins) for c, v in runs.items()}})

    spans = blocks.groupBy("bucket").applyInArrow(judge, "part int, nth array<int>, start array<int>, stop array<int>")

    def assemble(group: pa.Table, spans: pa.Table) -> pa.Table:
        owner, begin, end = (_flat(spans[c]) for c in ("nth", "start", "stop"))
        order = np.lexsort([begin, owner])
        owner, begin, end = owner[order], begin[order], end[order]
        nth = _numbered(group["uid"])
        own = np.stack([np.searchsorted(owner, nth), np.searchsorted(owner, nth, side="right")], axis=1).tolist()
        counts, removed, kept = [], [], []
        for place, s in _chunks(group["row"].combine_chunks().field(text), unit):
            raw, at = s.data.tobytes(), 0
            for n, (a, b) in zip(s.sizes.tolist(), own[place], strict=True):
                merged = _merged(begin[a:b].tolist(), end[a:b].tolist())
                edges = [0, *(e for m in merged for e in m), n]
                left = [raw[s.starts[at + x] : s.stops[at + y - 1]] for x, y in zip(edges[::2], edges[1::2], strict=True) if y > x]
                counts.append(n), removed.append([{"start": x, "stop": y} for x, y in merged]), kept.append(unit.between.join(left))
                at += n
        spans_type = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))
        return pa.table({"row": group["row"], "n_symbols": pa.array(counts, pa.int64()), "removed": pa.array(removed, spans_type), "kept": pa.array(kept, pa.binary())})

    outputs = {"n_symbols": "long", "removed": "array<struct<start:int,stop:int>>", "kept": "binary"}
    schema = docs.select(F.struct("*").alias("row"), *[F.lit(None).cast(t).alias(n) for n, t in outputs.items()]).schema
    done = rows.cogroup(spans.groupBy("part")).applyInArrow(assemble, schema)
    return with_outputs("row", done, list(outputs), docs)


def _flat(column: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(column.combine_chunks()).to_numpy()


def _pack(found: pa.Table, part: int, buckets: int) -> pa.Table:
    """The pieces of one part as rows of ``BLOCKS``, one for each bucket of anchors that it has."""
    coded = found["piece"].combine_chunks().dictionary_encode()
    which = coded.indices.to_numpy()
    anchors = np.empty(len(coded.dictionary), np.int32)
    anchors[which] = found["anchor"].to_numpy()
    order = np.lexsort([anchors, anchors % buckets])  # pieces of one anchor are alike and compress well together
    texts, anchors = coded.dictionary.take(pa.array(order)), anchors[order]
    filled, begins = np.unique(anchors % buckets, return_index=True)
    place = np.empty(len(order), np.int32)
    place[order] = np.arange(len(order))
    by = np.argsort(place[which], kind="stable")
    which = place[which][by]
    first = np.searchsorted(which, begins)
    sizes = pc.binary_length(texts).to_numpy()
    cuts = np.concatenate([[0], np.cumsum(sizes)])[np.append(begins, len(order))].tolist()
    data = b"".join(texts.to_pylist())
    own = which - np.repeat(begins, np.diff(np.append(first, len(which))))
    return pa.table({
        "bucket": filled.astype(np.int32), "part": np.full(len(filled), part, np.int32), "anchors": lists(anchors, begins), "sizes": lists(sizes, begins),
        "texts": pa.array([pa.compress(data[a:b], "zstd", asbytes=True) for a, b in zip(cuts, cuts[1:], strict=False)], pa.binary()),
        "piece": lists(own.astype(np.int32), first), **{c: lists(found[c].to_numpy()[by], first) for c in ("nth", "start", "doc")}})


def _no_blocks() -> pa.Table:
    none = pa.table({"anchor": pa.array([], pa.int32()), "piece": pa.array([], pa.binary()), "nth": pa.array([], pa.int32()),
                     "start": pa.array([], pa.int32()), "doc": pa.array([], pa.int64())})
    return _pack(none, 0, 1)


def _unpack(blocks: pa.Table) -> tuple[pa.Array, np.ndarray, pa.Table]:
    """The distinct pieces of all blocks, their anchors, and every occurrence with its piece's number."""
    sent = pc.list_value_length(blocks["sizes"]).to_numpy()
    sizes = _flat(blocks["sizes"])
    ends = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    bounds = ends[np.concatenate([[0], np.cumsum(sent)])]
    data = b"".join(pa.decompress(t, int(n), "zstd", asbytes=True) for t, n in zip(blocks["texts"].to_pylist(), np.diff(bounds), strict=True))
    coded = pa.Array.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(ends), pa.py_buffer(data)]).dictionary_encode()
    number = coded.indices.to_numpy()
    anchors = np.empty(len(coded.dictionary), np.int32)
    anchors[number] = _flat(blocks["anchors"])
    held = pc.list_value_length(blocks["piece"]).to_numpy()
    return coded.dictionary, anchors, pa.table({
        "piece": number[_flat(blocks["piece"]) + np.repeat(np.cumsum(sent) - sent, held)],
        "part": np.repeat(blocks["part"].to_numpy(), held), **{c: _flat(blocks[c]) for c in ("nth", "start", "doc")}})


def _numbered(uids: pa.ChunkedArray) -> np.ndarray:
    """Small numbers for the documents of a part, the same in whatever order its rows arrive."""
    return np.unique(uids.to_numpy(), return_inverse=True)[1].astype(np.int32)


def _merged(starts: list[int], stops: list[int]) -> list[list[int]]:
    """Ranges in order of their starts, with those that overlap or touch joined."""
    merged: list[list[int]] = []
    for start, stop in zip(starts, stops, strict=True):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(stop, merged[-1][1])
        else:
            merged.append([start, stop])
    return merged


def _window_counts(pieces: pa.Array, unit, length: int) -> np.ndarray:
    symbols = pc.add(pc.count_substring(pieces, b" "), 1) if unit is Words else pc.binary_length(pieces)
    return symbols.to_numpy().astype(np.int64) - length + 1
