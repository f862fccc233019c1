"""Near-duplicates by fingerprint against brute force."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import xxhash

from layercake.llm import simhash
from layercake.llm.components import connected_components


def fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def smallest_reachable(values, distance):
    group = dict.fromkeys(values, None)
    for start in sorted(values):
        todo = [start]
        while todo:
            i = todo.pop()
            if group[i] is None:
                group[i] = start
                todo += [j for j in values if group[j] is None and (values[i] ^ values[j]).bit_count() <= distance]
    return group


def test_near_duplicates_equal_brute_force(corpus, no_rows):
    docs = {r.doc_id: fingerprint(r.text) for r in corpus.collect()}
    group = smallest_reachable(docs, 2)
    rows = simhash.near_duplicates(corpus, 3, 2).collect()
    assert len(rows) == corpus.count()
    for r in rows:
        assert (r.fingerprint, r.component_id) == (f"{docs[r.doc_id]:016x}", group[r.doc_id])
    assert simhash.near_duplicates(no_rows, 3, 2).count() == 0


def test_fingerprints_split_few_texts_at_a_time(spark, monkeypatch):
    """Made-up texts, more than are split at once: the memory for their words stays below the size of the batch."""
    rng = random.Random(3)
    texts = [" ".join(rng.choices(["Ab", "c", "ddd", "É"], k=rng.randint(0, 900))) for _ in range(3000)] + [None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    tasks = []
    monkeypatch.setattr(type(docs), "mapInArrow", lambda rows, compute, schema: tasks.append(compute))
    simhash.fingerprints(docs, 3)
    batch = pa.RecordBatch.from_pydict({"key": list(range(len(texts))), "text": texts})
    pool, usual = pa.proxy_memory_pool(pa.default_memory_pool()), pa.default_memory_pool()
    pa.set_memory_pool(pool)
    try:
        found = next(tasks[0](iter([batch])))["fingerprint"].to_pylist()
    finally:
        pa.set_memory_pool(usual)
    assert [f % 2**64 for f in found[:300] + found[-2:]] == [fingerprint(t) for t in texts[:300] + texts[-2:]]
    assert pool.max_memory() < batch.nbytes


def test_rows_without_an_id_link_others(spark, monkeypatch):
    monkeypatch.setattr(simhash, "fingerprints", lambda docs, *_: docs)
    chain = [(9, 0b0), (None, 0b11), (None, 0b1111), (5, 0b111111), (None, -1), (None, -2), (7, 1 << 40 | 1 << 50 | 1 << 60)]
    rows = simhash.near_duplicates(spark.createDataFrame(chain, "key long, fingerprint long"), 3, 2, key="key").collect()
    assert {int(r.fingerprint, 16): r.component_id for r in rows} == {
        0b0: 5, 0b11: 5, 0b1111: 5, 0b111111: 5, 2**64 - 1: None, 2**64 - 2: None, 1 << 40 | 1 << 50 | 1 << 60: 7}


def test_linked_values_share_an_anchor():
    rng = random.Random(1)
    for distance in (0, 1, 2):
        flips = simhash._flips(1 + (distance + 1) // 2)
        anchors = lambda v: {v ^ int(f) for f in flips[simhash.syndromes(np.array([v], np.uint64))[0]]}
        for _ in range(300):
            a = rng.getrandbits(64)
            b = a
            for bit in rng.sample(range(64), distance):
                b ^= 1 << bit
            assert anchors(a) & anchors(b)


def test_components_of_chains_stars_and_loops(spark):
    rng = random.Random(2)
    links = [(i, i + 1) for i in range(100, 160)] + [(900, 900 + i) for i in range(1, 80)] + [(7, 7), (5, 3), (3, 5), (3, 4)]
    links += [(rng.randrange(2000, 2100), rng.randrange(2000, 2100)) for _ in range(70)]
    nodes = {n for pair in links for n in pair}
    expected = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            expected[a] = expected[b] = min(expected[a], expected[b])
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {n: c for n, c in expected.items() if n in found}
    assert nodes - set(found) <= {n for n in nodes if all(a == b for a, b in links if n in (a, b))}
