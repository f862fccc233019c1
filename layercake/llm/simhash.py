"""Near-duplicate documents by SimHash fingerprints."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layercake.llm.components import connected_components
from layercake.session import materialize

BITS = 64
HASH_SEED = 42
#: Texts that are split into words at a time.
TEXTS_AT_ONCE = 256


def fingerprint(text: bytes, shingle: int) -> int:
    """SimHash of words joined by single spaces: a bit is set if it is set in over half of the
    hashes of all runs of ``shingle`` words. Fewer words are one run; no words give 0."""
    if not text:
        return 0
    spaces = np.flatnonzero(np.frombuffer(text, np.uint8) == 32)
    if len(spaces) < shingle:
        return xxhash.xxh64_intdigest(text, HASH_SEED)
    starts = np.concatenate([[0], spaces[: len(spaces) - shingle + 1] + 1]).tolist()
    stops = np.concatenate([spaces[shingle - 1 :], [len(text)]]).tolist()
    hashes = np.array([xxhash.xxh64_intdigest(text[a:b], HASH_SEED) for a, b in zip(starts, stops, strict=True)], "<u8")
    counts = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), 4096):
        counts += np.unpackbits(hashes[i : i + 4096].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``key`` and ``fingerprint`` (64 bits as a signed long) of every document.

    Texts are lower-cased in A-Z and split at ASCII white space; NULL counts as empty. Split texts take
    several times their size in memory, so only a few are split at a time.
    """
    def normalized(texts: pa.Array) -> Iterator[bytes]:
        texts = texts.cast(pa.large_string())  # before it is sliced: Arrow misreads a slice that is cast
        for i in range(0, len(texts), TEXTS_AT_ONCE):
            words = pc.ascii_split_whitespace(pc.ascii_lower(texts.slice(i, TEXTS_AT_ONCE)))
            joined = pc.ascii_trim(pc.binary_join(words, pa.scalar(" ", pa.large_string())), " ").cast(pa.large_binary())
            yield from (t.as_py() or b"" for t in joined)

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(t, shingle) for t in normalized(batch["text"])), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch["key"], pa.array(found.view(np.int64))], ["key", "fingerprint"])

    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    return rows.mapInArrow(compute, "key long, fingerprint long")


def _flips(radius: int) -> list[np.ndarray]:
    """For each syndrome, the sets of at most ``radius`` bits (as masks) that lead to an anchor."""
    found = defaultdict(list)
    for n in range(radius + 1):
        for bits in combinations(range(BITS), n):
            syndrome, mask = 0, 0
            for b in bits:
                syndrome, mask = syndrome ^ b, mask | 1 << b
            found[syndrome].append(mask)
    return [np.array(found[s], np.uint64) for s in range(BITS)]


def syndromes(values: np.ndarray) -> np.ndarray:
    """The exclusive or of the positions of the set bits; anchors are the values where it is 0."""
    out = np.zeros(len(values), np.int64)
    for i in range(6):
        at = np.uint64(sum(1 << b for b in range(BITS) if b >> i & 1))
        out |= (np.bitwise_count(values & at).astype(np.int64) & 1) << i
    return out


def spanning_links(value: np.ndarray, node: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Fewest links that connect every two values for which steps of at most ``distance`` bits do."""
    left, links = np.arange(len(value)), []
    while len(left):
        reached, left = left[:1], left[1:]
        while len(reached) and len(left):
            found = np.zeros(len(left), bool)
            for i in reached:
                new = ~found & (np.bitwise_count(value[left] ^ value[i]) <= distance)
                links += [(int(node[i]), int(n)) for n in node[left[new]]]
                found |= new
            reached, left = left[found], left[~found]
    return links


def near_duplicates(docs: DataFrame, shingle: int, distance: int, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``key``, ``fingerprint`` (16 hexadecimal digits) and ``component_id`` of every document.

    Documents whose fingerprints differ in at most ``distance`` bits are linked, and
    ``component_id`` is the smallest id that can be reached over links. Equal fingerprints
    become one node first, so copies never meet as pairs.

    Anchors are a covering code: every 64-bit value is at most one bit from an anchor. The value
    halfway between two linked fingerprints has one too, so both lie within one bit plus half
    the distance, rounded up, of the same anchor. Each fingerprint goes to all anchors that
    near and is compared only with what meets it there. The space around an anchor bounds that:
    2,081 values for distance 2, however many copies a document has.

    Rows with a NULL id link others too, but never name a component: ``component_id`` is NULL only
    where no id can be reached. Empty texts share fingerprint 0.
    """
    prints = materialize(fingerprints(docs, shingle, text, key))
    nodes = materialize(prints.groupBy("fingerprint").agg(F.min("key").alias("least")))
    flips = _flips(1 + (distance + 1) // 2)

    def to_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            value = batch["fingerprint"].to_numpy()
            found = syndromes(value.view(np.uint64))
            for s in np.unique(found):
                at = np.flatnonzero(found == s)
                anchors = (value[at].view(np.uint64)[:, None] ^ flips[s]).ravel().view(np.int64)
                arrays = [anchors, np.repeat(value[at], len(flips[s]))]
                yield pa.RecordBatch.from_arrays([pa.array(a) for a in arrays], ["anchor", "value"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            met = [np.array(v.as_py(), np.int64) for v in batch["met"]]
            links = {pair for m in met for pair in spanning_links(m.view(np.uint64), m, distance)}
            pairs = np.array(sorted(links), np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    replicas = nodes.select("fingerprint").mapInArrow(to_anchors, "anchor long, value long")
    meetings = replicas.groupBy("anchor").agg(F.collect_list("value").alias("met")).where("size(met) > 1")
    links = meetings.select("met").mapInArrow(compare, "a long, b long")
    linked = materialize(nodes.join(connected_components(links).withColumnRenamed("node", "fingerprint"), "fingerprint"))
    reached = materialize(linked.groupBy("component").agg(F.min("least").alias("reached")))
    named = nodes.join(linked.join(reached, "component").select("fingerprint", "reached"), "fingerprint", "left").select(
        "fingerprint", F.coalesce("reached", "least").alias("component_id"))
    return prints.join(named, "fingerprint").select(
        F.col("key").alias(key), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
