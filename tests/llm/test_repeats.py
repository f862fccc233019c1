"""Removal of repeated text against brute force."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from layercake.llm import repeats, suffix_array, suffix_trees


@pytest.fixture
def small_parts(monkeypatch):
    monkeypatch.setattr(repeats, "PART_BYTES", 6000)
    monkeypatch.setattr(repeats, "CHUNK", 3000)


def covered(symbols, gone, length):
    return {i for start in gone for i in range(start, start + length)} if symbols else set()


def spans(r):
    assert all(a.stop < b.start for a, b in zip(r.removed, r.removed[1:], strict=False))
    return {i for s in r.removed for i in range(s.start, s.stop)}


@pytest.mark.parametrize("length", [20, 35])
def test_passages_equal_brute_force(corpus, no_rows, small_parts, length):
    rows = suffix_trees.remove_repeated_passages(corpus.withColumn("kept", F.lit("clash")), length).collect()
    assert len(rows) == corpus.count()
    words = [re.findall(r"[^\x20\x09-\x0D]+", r.text or "") for r in rows]
    seen = defaultdict(int)
    for w in words:
        for i in range(len(w) - length + 1):
            seen[tuple(w[i : i + length])] += 1
    removed = 0
    for r, w in zip(rows, words, strict=True):
        gone = covered(w, [i for i in range(len(w) - length + 1) if seen[tuple(w[i : i + length])] > 1], length)
        assert (r.n_symbols, spans(r)) == (len(w), gone)
        assert bytes(r.kept) == " ".join(x for i, x in enumerate(w) if i not in gone).encode()
        removed += len(gone)
    assert removed > 1000
    assert suffix_trees.remove_repeated_passages(no_rows, length).count() == 0


@pytest.mark.parametrize("length", [30, 50])
def test_repeated_text_equals_brute_force(corpus, no_rows, small_parts, length):
    docs = corpus.withColumn("doc_id", F.when(F.col("doc_id") != 20, F.col("doc_id")))
    rows = suffix_array.remove_repeated_text(docs, length).collect()
    assert len(rows) == corpus.count()
    first, last = {}, 10**9
    texts = [((r.text or "").encode(), last if r.doc_id is None else r.doc_id, r) for r in rows]
    for t, doc, _ in texts:
        for i in range(len(t) - length + 1):
            first[t[i : i + length]] = min(doc, first.get(t[i : i + length], last))
    for t, doc, r in texts:
        gone = covered(t, [i for i in range(len(t) - length + 1) if first[t[i : i + length]] < doc], length)
        assert (r.n_symbols, spans(r)) == (len(t), gone)
        assert bytes(r.kept) == bytes(b for i, b in enumerate(t) if i not in gone)
    assert suffix_array.remove_repeated_text(no_rows, length).count() == 0


def test_suffixes_are_in_order():
    rng = random.Random(4)
    for n in [*range(12), 50, 333]:
        for letters in (1, 2, 30):
            codes = np.array([rng.randint(1, letters) for _ in range(n)], np.int64)
            order = suffix_array.suffix_array(codes, n)
            assert order.tolist() == sorted(range(n), key=lambda i: codes[i:].tolist())
            shallow = [codes[i : i + 7].tolist() for i in suffix_array.suffix_array(codes, 7)]
            assert shallow == sorted(shallow)


def test_nodes_stand_for_equal_beginnings():
    rng = random.Random(4)
    codes = np.array([rng.randint(1, 3) for _ in range(500)], np.int64)
    for depth in (1, 2, 5, 8):
        nodes = suffix_trees.tree_nodes(codes, depth)
        paths = [tuple(codes[i : i + depth]) for i in range(len(codes) - depth + 1)]
        assert len(nodes) == len(paths) and len(set(zip(nodes.tolist(), paths, strict=True))) == len(set(paths)) == len(set(nodes.tolist()))


def test_a_short_common_phrase_makes_no_repeat():
    # Made-up texts with nothing in common but a phrase that is much shorter than a window.
    rng = np.random.default_rng(5)
    texts = [np.concatenate([rng.integers(97, 123, 70), np.full(20, 32), rng.integers(97, 123, 70)]).astype(np.uint8) for _ in range(200)]
    anchors = [repeats.anchored_pieces(t, np.array([len(t)]), 50, repeats.Bytes.run)[2] for t in texts]
    assert all(len(a) for a in anchors) and len(np.unique(np.concatenate(anchors))) == sum(len(a) for a in anchors)
