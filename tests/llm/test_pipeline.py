"""The whole pipeline on made-up documents, and each stage on odd ones."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


@pytest.fixture
def folder(spark, corpus, tmp_path):
    corpus.dropDuplicates(["doc_id"]).write.parquet(str(tmp_path / "documents.parquet"))
    passage = corpus.where("doc_id = 40").first().text
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_pipeline_keeps_clean_documents(spark, corpus, folder):
    rows = corpus_pipeline.run(spark, folder).collect()
    ids = Counter(r.doc_id for r in rows)
    assert max(ids.values()) <= 2
    assert not ids.keys() & {0, 1, 2, 6, 40}  # no letters, or a benchmark passage
    assert len(ids.keys() & {20, *range(80, 105)}) <= 1  # one text
    assert {r.shard for r in rows} == set(range(8))


@pytest.mark.parametrize("label", [None, "und"])
def test_unlabelled_documents_with_letters_stay(spark, corpus, folder, label):
    docs = corpus.withColumn("lang", F.lit(label).cast("string"))
    dropped = docs.exceptAll(corpus_pipeline.identify_language(spark, docs, folder))
    assert {r.text for r in dropped.collect()} == {None, "", "   ", "!!! ???"}


def test_near_duplicates_are_dropped_by_row(spark, folder):
    copied, clean, other = ("one two three four five", "six seven eight nine ten", "red green blue black white")
    rows = [(3, copied), (3, copied), (4, copied), (4, clean), (None, copied), (None, other), (None, other)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, folder).collect()
    assert Counter(map(tuple, kept)) == Counter([(3, copied), (4, clean), (None, other)])


def test_stages_return_the_columns_of_documents(spark, corpus, no_rows, folder):
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, corpus, folder)
        assert kept.columns == corpus.columns, name
        assert not kept.exceptAll(corpus.union(corpus)).count()
        assert stage(spark, no_rows, folder).count() == 0
    assert corpus_pipeline.STAGES[-1][1](spark, no_rows, folder).count() == 0
