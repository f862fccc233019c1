"""Language-model scores against a plain computation."""

from __future__ import annotations

import re
from collections import Counter
from math import isclose, log10

import pyarrow as pa
import xxhash
from pyspark.sql import functions as F

from layercake.llm import scoring


def tokens(text):
    return [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), None]


def test_scores_equal_a_plain_model(corpus, monkeypatch):
    monkeypatch.setattr(scoring, "PART_BYTES", 5000)
    docs = corpus.withColumn("trains", F.col("doc_id") % 4 > 0).withColumn("score", F.lit("clash"))
    rows = scoring.score_documents(docs, "trains").collect()
    assert len(rows) == corpus.count()
    learned = [tokens(r.text) for r in rows if r.trains]
    words, pairs = Counter(w for t in learned for w in t), Counter(p for t in learned for p in zip(["start", *t], t, strict=False))
    before = Counter(w for t in learned for w in [("start",), *t[:-1]])
    n, distinct, often = sum(words.values()), len(words), Counter(words.values())
    cut = often[1] / (often[1] + 2 * often[2] + 1)
    share = lambda w: (words[w] - cut if words[w] else cut * distinct) / n
    for r in rows:
        text = tokens(r.text)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(text), sum(words[w] > 0 for w in text), n)
        assert isclose(r.base_score, sum(log10((words[w] + 0.5) / (n + 0.5 * (distinct + 1))) for w in text))
        path = zip([("start",), *text], text, strict=False)
        assert isclose(r.score, sum(log10(
            (pairs["start" if h == ("start",) else h, w] + scoring.PRIOR * share(w)) / (before[h] + scoring.PRIOR)) for h, w in path), rel_tol=1e-9)


def test_held_out_documents_are_likelier_than_by_frequency_alone(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").withColumn("trains", F.col("doc_id") % 5 > 0)
    score, base = scoring.score_documents(docs, "trains").where("not trains").agg(F.sum("score"), F.sum("base_score")).first()
    assert score > base


def test_nothing_to_learn_from(corpus, no_rows):
    rows = scoring.score_documents(corpus.withColumn("trains", F.lit(None).cast("boolean")), "trains").collect()
    assert {(r.n_known, r.train_tokens) for r in rows} == {(0, 0)}
    assert scoring.score_documents(no_rows.withColumn("trains", F.lit(True)), "trains").count() == 0


def test_scores_are_finite_when_no_word_occurs_twice(spark):
    docs = spark.createDataFrame([(1, "a b c c c", True), (2, "b a", False), (3, "new", False), (4, None, False)], "doc_id long, text string, trains boolean")
    assert all(-20 < r.score < 0 for r in scoring.score_documents(docs, "trains").collect())


def test_texts_split_a_few_at_a_time_keep_every_token(monkeypatch):
    texts = [f"One two  tHREE {'word ' * (i % 7)}É{i % 5}\n" if i % 11 else None for i in range(500)] + ["", "  "]
    expected = [[xxhash.xxh64_intdigest(w) if w else scoring.END for w in tokens(t)] for t in texts]
    for size in (10, 1000, 10**9):
        monkeypatch.setattr(scoring, "SPLIT_BYTES", size)
        found = scoring.tokenize(pa.array(texts))
        assert found.sizes.tolist() == [len(t) for t in expected]
        assert found.words[found.ids].tolist() == [w for t in expected for w in t]
    assert scoring.tokenize(pa.array([], pa.string())).sizes.tolist() == []
