"""Turn raw documents into a sharded training mix.

Each stage takes ``(spark, docs, sf_dir)`` and returns what it keeps; :func:`run` stores the result
of a stage as Parquet in the shared checkpoint folder and reads it back for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layercake.llm import decontamination, jobs, language, mixing, sharding, simhash
from layercake.llm.common import store


def _neutral(docs: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """``docs`` with numbered column names, which no operator's output can replace, and the way back."""
    names = {c: f"column_{i}" for i, c in enumerate(docs.columns)}
    return docs.toDF(*names.values()), names


def _restored(docs: DataFrame, names: dict[str, str]) -> DataFrame:
    return docs.select(*[F.col(n).alias(c) for c, n in names.items()])


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without any letter; they have no language."""
    network = language.learn_languages(docs)
    if not network.languages:  # no document is labelled, so none can be told a language
        return docs.where(language.has_letter(F.col("text")))
    docs, names = _neutral(docs)
    found = language.predict_languages(docs, network, names["text"])
    return _restored(found.where(F.col("lang_pred") != language.UNKNOWN), names)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near-duplicates: the one with the smallest id, or any if none has an id.

    Ids can repeat or be missing, so rows are told apart by a stored number.
    """
    docs, names = _neutral(docs)
    docs = store(docs.withColumn("number", F.monotonically_increasing_id()))
    groups = store(simhash.near_duplicates(docs, jobs.SIMHASH_SHINGLE, jobs.SIMHASH_DISTANCE, names["text"], "number"))
    order = F.struct(F.col(names["doc_id"]).isNull(), names["doc_id"], "number")
    first = docs.select("number", order.alias("order")).join(groups, "number").groupBy("component_id").agg(F.min("order").alias("order"))
    repeats = groups.select("number").join(first.select("order.number"), "number", "left_anti")
    return _restored(docs.join(repeats, "number", "left_anti"), names)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a passage with a benchmark item."""
    items = jobs.table(spark, sf_dir, "benchmark")
    docs, names = _neutral(docs)
    found = decontamination.find_contamination(
        docs, items.withColumnRenamed("text", names["text"]), jobs.BENCHMARK_WINDOW, names["text"], names["doc_id"])
    return _restored(found.where(F.size("spans") == 0), names)


def mix_by_weight(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source has its share of the words."""
    docs, names = _neutral(docs)
    mixed = mixing.mix_sources(
        docs, jobs.SOURCE_WEIGHTS, jobs.MIX_SHARE, jobs.MOST_REPEATS, text=names["text"], source=names["source"], key=names["doc_id"])
    return _restored(mixed.withColumn("copy", F.explode(F.array_repeat(F.lit(1), F.col("times")))), names)


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document in a shard of nearly equal bytes."""
    return sharding.shard_by_bytes(docs, jobs.SHARDS)


STAGES = [
    ("language", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_by_weight),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = jobs.table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs
