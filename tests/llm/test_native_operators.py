"""URL filters, decontamination and sharding against brute force."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from layercake.llm import decontamination, sharding, url_filters
from tests.plans import plan_text

RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.net", "/en/x", "block"), ("a.b.c", "/", "block"),
         ("example.net", "/en/", "block"), ("com", "", "block"), ("c", "/p", "allow"), (None, "/", "block")]
URLS = ["http://net/", "http://NET", "https://www.Example.net/en/a?q", "x://example.net/en/xy#f", "http://notexample.net/en/", "http://example.net/de/",
        None, "", "no scheme.net/", "://a.b.c/p1", "http://b.c/p", "http://z.a.b.c/q", "http://user@net:80/", "http://a.com", "http://com?x=/", "http://.net/", "http://net./", "a://b://net/"]


def expected_verdict(url):
    host, path = "", ""
    if url and "://" in url:
        host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1]).groups()
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    held = {}
    for h, p, v in RULES:
        if h is not None:
            held[h, p] = max(v, held.get((h, p), ""))
    fits = [(len(h + p), len(h), h + p, v) for (h, p), v in held.items() if (host == h or host.endswith("." + h)) and path.startswith(p)]
    best = max(fits, default=(0, 0, None, "allow"))
    return host, path, best[2], best[3]


def test_url_filters_equal_brute_force(spark):
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(URLS * 20)], "page_id long, url string, rule string").repartition(7)
    rows = url_filters.filter_urls(pages, rules).collect()
    assert len(rows) == len(URLS) * 20
    for r in rows:
        assert (r.host, r.path, r.rule, r.verdict) == expected_verdict(r.url), r.url


def test_url_filters_without_rules_or_pages(spark):
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    pages = spark.createDataFrame([("http://net/",)], "url string")
    assert url_filters.filter_urls(pages.limit(0), rules).count() == 0
    assert [r.verdict for r in url_filters.filter_urls(pages, rules.limit(0), default="block").collect()] == ["block"]


def contamination(text, items, window):
    word = lambda t: re.findall(decontamination.WORD, re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    words, hit, found = word(text), set(), set()
    for item, passage in items:
        other = word(passage)
        n = min(window, len(other))
        windows = {tuple(other[i : i + n]) for i in range(len(other) - n + 1)} if n else set()
        for i in range(len(words) - n + 1):
            if tuple(words[i : i + n]) in windows:
                hit.update(range(i, i + n))
                found.add(str(item))
    return len(words), hit, sorted(found)


def test_decontamination_equals_brute_force(spark, corpus):
    texts = [r.text for r in corpus.orderBy("doc_id").collect()]
    capitals = corpus.where("doc_id IN (13, 22)").withColumn("text", F.upper("text"))
    mixed = corpus.where("doc_id IN (13, 22)").withColumn("text", F.translate("text", "aceg", "ACEG"))
    corpus = corpus.union(capitals.withColumn("doc_id", F.col("doc_id") + 1000)).union(mixed.withColumn("doc_id", F.col("doc_id") + 2000))
    items = [(1, " ".join(texts[13].split()[5:40])), (2, "word"), (10, "A  b"), (3, None), (4, "!"), (5, texts[8][:300]), (5, texts[8][:300]),
             (6, texts[20]), (7, "never seen " * 9), (8, texts[22].upper())]
    found = decontamination.find_contamination(corpus, spark.createDataFrame(items, "item_id long, text string"), 10).collect()
    assert len(found) == len(texts) + 4
    for r in found:
        n, hit, ids = contamination(r.text, items, 10)
        assert (r.n_words, r["items"]) == (n, ids)
        assert {i for s in r.spans for i in range(s.start, s.stop)} == hit
        assert all(a.stop < b.start for a, b in zip(r.spans, r.spans[1:], strict=False))


def test_decontamination_of_empty_tables(spark, corpus, no_rows):
    items = spark.createDataFrame([(1, "a b c")], "item_id long, text string")
    assert decontamination.find_contamination(no_rows, items).count() == 0
    assert decontamination.find_contamination(corpus, items.limit(0)).where("size(spans) > 0").count() == 0


def test_shards_are_contiguous_and_even(spark, corpus, no_rows):
    docs = corpus.withColumn("doc_id", F.when(F.col("doc_id") % 9 > 0, F.col("doc_id"))).withColumn("shard", F.lit("clash"))
    rows = sharding.shard_by_bytes(docs, 4).collect()
    assert len(rows) == corpus.count()
    size = lambda r: len((r.text or "").encode()) + 1
    rows.sort(key=lambda r: (r.shard, r.slot))
    ids = [-1 if r.doc_id is None else r.doc_id for r in rows]
    assert ids == sorted(ids)
    even = sum(map(size, rows)) / 4
    for shard in range(4):
        own = [r for r in rows if r.shard == shard]
        assert [r.slot for r in own] == list(range(len(own)))
        assert abs(sum(map(size, own)) - even) <= max(map(size, rows))
    assert sharding.shard_by_bytes(no_rows, 4).count() == 0


def test_ordered_documents_are_not_shuffled_again(spark, corpus):
    plan = plan_text(sharding.shard_by_bytes(corpus, 4))
    moved = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan)
    assert moved
    assert not [columns for columns in moved if "row#" in columns]
