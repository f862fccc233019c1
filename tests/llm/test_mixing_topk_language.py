"""Source mixing, exact search and language identification."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from layercake.llm import language, mixing, topk


def targets(sizes, weights, share, most):
    """Share out by weight, cut at the limit and share out the excess again until nothing is above."""
    weight = {s: weights[i % len(weights)] for i, s in enumerate(sizes)}
    full, target = set(), {}
    while True:
        rest = share * sum(sizes.values()) - sum(most * sizes[s] for s in full)
        open_ = [s for s in sizes if s not in full]
        target = {s: most * sizes[s] if s in full else rest * weight[s] / sum(weight[o] for o in open_) for s in sizes}
        over = {s for s in open_ if target[s] > most * sizes[s]}
        if not over:
            return target
        full |= over


def test_mix_meets_its_targets_the_same_way_each_time(corpus, no_rows):
    mixed = mixing.mix_sources(corpus, [5, 2, 1], 1.5, 2)
    rows = mixed.collect()
    assert len(rows) == corpus.count()
    sizes = {}
    for r in sorted(rows, key=lambda r: (r.source is None, r.source or "")):
        sizes[r.source] = sizes.get(r.source, 0) + r["size"]
        assert r["size"] == len([w for w in (r.text or "").replace("\r", " ").split() if w])
    expected = targets(sizes, [5, 2, 1], 1.5, 2)
    for source, target in expected.items():
        own = [r for r in rows if r.source == source]
        assert abs(own[0].target - target) < 1e-6 * target
        assert abs(sum(r["size"] * r.times for r in own) - target) <= 0.005 * target
    assert {r.times for r in rows} <= {0, 1, 2}
    again = mixing.mix_sources(corpus.repartition(3), [5, 2, 1], 1.5, 2)
    assert mixed.exceptAll(again).count() == 0
    assert mixing.mix_sources(no_rows, [5, 2, 1]).count() == 0


def test_budgets_are_met_exactly_where_lengths_allow():
    rng = np.random.default_rng(3)
    for _ in range(200):
        lengths = rng.choice(60, rng.integers(1, 9), replace=False)
        counts = rng.integers(1, 6, len(lengths))
        sums = {0}
        for length, count in zip(lengths, counts, strict=True):
            sums = {s + int(length) * n for s in sums for n in range(count + 1)}
        budget = int(rng.integers(0, max(sums) + 5))
        taken = mixing.fit_budget(lengths, counts, budget)
        assert (taken >= 0).all() and (taken <= counts).all()
        reached = int((taken * lengths).sum())
        assert reached == max(s for s in sums if s <= budget)


def test_large_budgets_are_filled_before_the_last_words_are_fitted():
    lengths, counts = np.arange(1, 3000), np.full(2999, 40)
    for budget in (10**6, 10**8 + 7):
        taken = mixing.fit_budget(lengths, counts, budget)
        assert (taken <= counts).all() and int((taken * lengths).sum()) == budget


def test_top_k_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(topk, "SHARD_TILE", 37)
    monkeypatch.setattr(topk, "QUERY_TILE", 5)
    rng = np.random.default_rng(0)
    rows = [(i, [float(x) for x in rng.normal(0, 0.2, 4).round(1)]) for i in range(150)]
    rows += [(200, None), (210, [float("nan"), 1.0]), (220, [None, 1.0]), (230, [float("inf")]), (240, []), (250, [0.3]), (260, [1e9, 2e9, 0.0, 0.0])]
    table = spark.createDataFrame(rows, "id long, v array<float>").select("id", topk.whole_vectors(F.col("v"), 256).alias("vector"))
    found = [tuple(r) for r in topk.top_k(table, table.where("id % 10 = 0"), 5).orderBy("query_id", "rank").collect()]
    whole = {i: [int(np.floor(float(np.float32(x)) * 256)) for x in v] for i, v in rows if v is not None and all(x is not None and np.isfinite(x) for x in v)}
    expected = []
    for q in sorted(i for i in whole if i % 10 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v, strict=False)), i) for i, v in whole.items() if i != q)
        expected += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scores[:5])]
    assert found == expected
    assert topk.top_k(table.limit(0), table, 5).count() == 0


def test_top_k_of_repeated_ids(spark):
    rng = np.random.default_rng(1)
    rows = [(i, [int(x) for x in rng.integers(-9, 9, 3)]) for i in [*range(40), *range(20, 40)]] + [(7, [50 + i, 50, 50]) for i in range(8)]
    table = spark.createDataFrame(rows, "id long, vector array<long>").repartition(3)
    expected = []
    for q, vector in (r for r in rows if r[0] in (7, 30)):
        scores = sorted((-sum(a * b for a, b in zip(vector, v, strict=True)), i) for i, v in rows if i != q)
        expected += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scores[:5])]
    assert sorted(map(tuple, topk.top_k(table, table.where("id IN (7, 30)"), 5).collect())) == sorted(expected)


def test_languages_are_told_apart_on_held_out_documents(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    net = language.learn_languages(docs.where("doc_id % 4 > 0"))
    found = language.predict_languages(docs.where("doc_id % 4 = 0").withColumn("score", F.lit("clash")), net)
    share, least, most = found.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.min("score"), F.max("score")).first()
    assert share > 0.95 and 0 <= least and most <= 1


def test_long_texts_teach_from_all_over(spark, monkeypatch):
    monkeypatch.setattr(language, "train", lambda texts, languages, seed: texts)
    letters = "abcdefghijklmnopqrst"
    docs = spark.createDataFrame([(1, "".join(c * 5000 for c in letters), "en"), (2, "é" * 10_000, "fr")], "doc_id long, text string, lang string")
    assert language.learn_languages(docs) == ["".join(c * 1000 for c in letters).encode(), ("é" * 10_000).encode()]


def test_odd_texts_have_no_language(corpus, no_rows):
    net = language.train([b"the cat and the dog", b"le chat et le chien"] * 5, ["en", "fr"] * 5, rounds=5)
    by_text = {r.text: r.lang_pred for r in language.predict_languages(corpus, net).collect()}
    assert {by_text[t] for t in (None, "", "   ", "!!! ???")} == {"und"}
    assert by_text["word"] in ("en", "fr")
    assert language.predict_languages(no_rows, net).count() == 0
    nothing = language.learn_languages(no_rows)
    assert {r.lang_pred for r in language.predict_languages(corpus, nothing).collect()} == {"und"}


def test_gradients_match_small_steps():
    net = language.train([b"ab", b"cd"], ["x", "y"], hidden=3, rounds=1)
    for p in net.weights():
        p += 0.01
    text, target = np.array([[97, 99], [98, 100], [97, language.PAD]]), np.array([0, 1])
    filled = text != language.PAD

    def loss():
        chosen = language.label_positions(net, text)[target, :, [0, 1]].T
        return -float((np.log(chosen.astype(np.float64)) * filled).sum() / filled.sum())

    for p, g in zip(net.weights(), language._gradients(net, text, target), strict=True):
        at = np.unravel_index(np.abs(g).argmax(), g.shape)
        before, p[at] = p[at], p[at] + 1e-2
        up = loss()
        p[at] = before - 1e-2
        down, p[at] = loss(), before
        assert abs((up - down) / 2e-2 - g[at]) < 0.02 * abs(g[at]) + 1e-3


def test_long_texts_are_pooled_over_every_byte():
    net = language.train([b"the cat and the dog", b"le chat et le chien"] * 5, ["en", "fr"] * 5, rounds=20)
    text = b"the cat " * 500
    whole = language.pooled(net, pa.array([text, None, b"cat"]))[0]
    pieces = [text[i : i + language.SEGMENT] for i in range(0, len(text), language.SEGMENT)]
    each = [language.label_positions(net, np.frombuffer(p, np.uint8).astype(int)[:, None])[:, :, 0].sum(axis=1) for p in pieces]
    assert np.allclose(whole, np.sum(each, axis=0) / len(text), atol=1e-5)


def test_language_samples_are_full_and_bounded(spark):
    rows = spark.range(6000).selectExpr(
        "id doc_id", "if(id % 3 = 0, 'same text', concat('text ', id, repeat(' more', 50))) text", "if(id % 10 = 0, 'de', 'en') lang")
    rows = rows.union(rows.where("doc_id < 900")).union(spark.sql("SELECT NULL, 'one copy', 'fr' FROM range(500)"))
    found = language.sample_languages(rows, 100, 60).collect()
    assert {lang: sum(r.lang == lang for r in found) for lang in ("de", "en", "fr")} == {"de": 100, "en": 100, "fr": 1}
    assert max(len(r.text) for r in found) <= 60
