"""Line removal, the hash tree and centroid clustering equal plain loops over the same rows."""

from __future__ import annotations

import math
import os
import zlib
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from layercake.llm import centroids, jobs, lines, manifest


def H(*parts):
    return sha256("".join(parts).encode()).hexdigest()


# -- lines ------------------------------------------------------------------------------------
def same(line):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(" \t\n\x0b\x0c\r"))


def without_repeated_lines(rows, shortest):
    """(id, text) rows to (lines, dropped, kept text), in the order of ``rows``."""
    place = lambda i: math.inf if i is None else i
    holders = {}
    for i, text in rows:
        for line in (text or "").split("\n"):
            holders.setdefault(same(line), set()).add(place(i))
    out = []
    for i, text in rows:
        own = (text or "").split("\n")
        kept = [x for x in own if len(same(x)) < shortest or min(holders[same(x)]) == place(i)]
        out.append((i, len(own), len(own) - len(kept), "\n".join(kept)))
    return out


@pytest.fixture(scope="module")
def lined(spark):
    """Invented texts that share lines: one very common line, a long text, odd spacing and case, NULLs."""
    common, rows = "this line is in nearly every text", [(None, None), (None, "only here, without an id"), (3, ""), (4, "\n\n"), (5, "ÉCOLE ÉCOLE É")]
    for i in range(6, 200):
        rows.append((i, f"\t{common.upper() if i % 3 else common} \r\nline number {i % 40:08}\nshort\nécole école é{' ' * (i % 2)}\n{'end' * (i % 5)}"))
    rows += [(None, common), (7, f"{common}\nline number 00000007\nfresh words, same id"), rows[20], (0, f"x\n{common}\n{common}"), (500, "\n".join(f"row {i} of a long text" for i in range(5000))), (501, "row 77 of a long text\x0b")]
    return rows


def test_lines_equal_brute_force(spark, lined):
    docs = spark.createDataFrame([(*r, "clash") for r in lined], "doc_id long, text string, n_lines string").repartition(7)
    found = lines.drop_repeated_lines(docs)
    assert sorted(map(repr, ((r.doc_id, r.n_lines, r.n_dropped, r.kept) for r in found.collect()))) == sorted(map(repr, without_repeated_lines(lined, 10)))
    for r in found.where("keep IS NOT NULL").collect():
        assert (~lines.keeps(r.keep, r.n_lines)).sum() == r.n_dropped > 0
    assert lines.drop_repeated_lines(docs.limit(0)).count() == 0


def test_a_run_of_equal_lines_may_cross_partitions(spark):
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.concat(F.lit("the very same line\nanother line "), "id").alias("text")).repartition(9)
    found = lines.drop_repeated_lines(docs)
    assert found.where("doc_id = 0 AND n_dropped = 0 OR doc_id > 0 AND n_dropped = 1").count() == 20_000


# -- hash tree --------------------------------------------------------------------------------
def tree(leaves):
    """The root of some leaves, and the nodes beside each leaf's ancestors as (before, after)."""
    paths, nodes, under = [[] for _ in leaves], list(leaves), [[i] for i in range(len(leaves))]
    while len(nodes) > 1:
        above, owners = [], []
        for i in range(0, len(nodes), 2):
            pair = nodes[i : i + 2]
            for j, members in enumerate(under[i : i + 2]):
                for leaf in members:
                    paths[leaf].append(("".join(pair[:j]), "".join(pair[j + 1 :])))
            above.append(H(*pair)), owners.append(sum(under[i : i + 2], []))
        nodes, under = above, owners
    return nodes[0], paths


def proofs(rows):
    """(id, group, written, found) rows to what a check against the tree returns."""
    groups = {}
    for r in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[2])):
        groups.setdefault(r[1], []).append(r)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    lower = {g: tree([r[2] for r in groups[g]]) for g in names}
    root, upper = tree([lower[g][0] for g in names])
    out = []
    for g, rest in zip(names, upper, strict=True):
        for r, path in zip(groups[g], lower[g][1], strict=True):
            folded = r[3]
            for before, after in path + rest:
                folded = H(before, folded, after)
            out.append((r[0], r[2], lower[g][0], root, H(*(side for step in path + rest for side in step)), folded, folded == root))
    return out


@pytest.mark.parametrize("levels", [1, 3, 10])
def test_every_record_is_proved_like_in_one_plain_tree(spark, levels):
    names = [None, "", "de", "en", "é", "zh"]
    rows = [(i if i % 17 else None, names[int(i**0.5) % 5], H(str(i % 50)), H(str(i % 50 + (i % 7 == 0)))) for i in range(90)] + [(1, "zh", H("one"), H("one"))]
    records = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, lang string, leaf string, found string, root string").repartition(4)
    found = manifest.verify_records(records, "leaf", "found", height=levels)
    # Records equal in id and digest may stand in either order.
    loose = lambda r: (r[0], r[1], r[2], r[3], r[6])
    got = [(r.doc_id, r.leaf, r.subroot, r.root, r.proof_sha256, r.folded_root, r.verified) for r in found.collect()]
    assert sorted(map(repr, map(loose, got))) == sorted(map(repr, map(loose, proofs(rows))))
    assert sorted(map(repr, (r for r in got if r[0]))) == sorted(map(repr, (r for r in proofs(rows) if r[0])))
    assert manifest.verify_records(records.limit(0), "leaf", "found").count() == 0


def test_a_new_version_copies_only_the_ancestors_of_its_leaf():
    block = manifest.Block([H(str(i)) for i in range(5)], 5)
    assert block.root == tree([H(str(i)) for i in range(5)])[0]
    nodes = manifest.copied_ancestors(H("new"), block.path(4))
    assert len(nodes) == 4 and nodes[-1] == tree([*(H(str(i)) for i in range(4)), H("new")])[0]


# -- centroids --------------------------------------------------------------------------------
def clusters(rows, count, rounds, width, scale, first):
    whole = [(first(i), [max(-(2**27), min(2**27, math.floor(scale * float(np.float32(x))))) for x in v], i) for i, v in rows
             if v is not None and len(v) == width and all(x is not None and math.isfinite(x) for x in v)]
    centres = [v for _, v, _ in sorted(whole, key=lambda r: (r[0] is None, r[:2]))[:count]]
    nearest = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), n) for n, c in enumerate(centres))
    for _ in range(rounds):
        members = [[] for _ in centres]
        for _, v, _ in whole:
            members[nearest(v)[1]].append(v)
        centres = [[sum(c) // len(m) for c in zip(*m, strict=True)] if m else old for m, old in zip(members, centres, strict=True)]
    found = [(i, *nearest(v)) for _, v, i in whole]
    inertia = [sum(d for _, d, n in found if n == c) for c in range(len(centres))]
    return [(i, n, d, inertia[n], sum(inertia), H(",".join(map(str, centres[n])))) for i, d, n in found]


def test_clusters_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    rows = [(i, [float(x) for x in rng.normal(i % 6, 0.4, 3).round(1)]) for i in range(150)]
    rows += [(200, None), (201, [1.0, None, 2.0]), (202, [float("nan")] * 3), (203, [1.0, float("inf"), 0.0]), (204, []), (205, [1.0]), (None, [0.0, 0.0, 1.0]), (206, [3e30, -3e30, 0.0])]
    rows += [rows[3]] * 30
    table = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<float>, cluster int").repartition(5)
    text = F.col("vec_id").cast("string")
    for count in (8, 1000):
        found = centroids.cluster_vectors(table, count, 4, 3, 16, F.sha2(text, 256))
        got = [(r.vec_id, r.cluster, r.distance, r.cluster_inertia, r.inertia, H(",".join(map(str, r.centroid)))) for r in found.collect()]
        assert sorted(map(repr, got)) == sorted(map(repr, clusters(rows, count, 4, 3, 16, lambda i: None if i is None else H(str(i)))))
    assert centroids.cluster_vectors(table.limit(0), 8, 4, 3, 16, text).count() == 0


# -- the jobs, with their production settings, over whole tables -------------------------------
@pytest.fixture(scope="module")
def folder(tmp_path_factory, lined):
    """Tables of made-up rows, as files."""
    path = str(tmp_path_factory.mktemp("corpus"))
    rng = np.random.default_rng(9)
    docs = [(i, t, ["en", "de", None, "é"][n % 4], ["a", None][n % 2], None if n % 5 == 0 else len(t or "")) for n, (i, t) in enumerate(lined) if i is not None]
    docs = list({d[0]: d for d in docs}.values())
    columns = ("doc_id", "text", "lang", "source", "n_chars")
    pq.write_table(pa.table({c: [d[n] for d in docs] for n, c in enumerate(columns)}), os.path.join(path, "documents.parquet"))
    vectors = [rng.normal(0, 0.3, 64).astype(np.float32).tolist() for _ in range(300)] + [None, [1.0]]
    pq.write_table(pa.table({"vec_id": list(range(302)), "embedding": pa.array(vectors, pa.list_(pa.float32()))}), os.path.join(path, "embeddings.parquet"))
    return path, docs, vectors


def test_jobs_equal_brute_force(spark, folder):
    path, docs, vectors = folder
    rows = lambda df: sorted(map(repr, map(tuple, df.collect())))
    expected = [(i, n, dropped, H(kept)) for i, n, dropped, kept in without_repeated_lines([d[:2] for d in docs], 10)]
    assert rows(jobs.documents_without_repeated_lines(spark, path)) == sorted(map(repr, expected))

    def leaf(doc_id, text, lang, source, n_chars):
        return H(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)))

    records = []
    for i, text, lang, source, n_chars in docs:
        altered = n_chars + 1 if n_chars is not None and zlib.crc32(str(i).encode()) % 7 == 0 else n_chars
        records.append((i, lang, leaf(i, text, lang, source, n_chars), leaf(i, text, lang, source, altered)))
    assert rows(jobs.document_manifest(spark, path)) == sorted(map(repr, proofs(records)))

    expected = clusters(list(enumerate(vectors)), 40, 5, 64, 256, lambda i: H(f"2:{i}"))
    assert rows(jobs.vector_clusters(spark, path)) == sorted(map(repr, expected))
