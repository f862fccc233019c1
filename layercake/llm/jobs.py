"""Runnable corpus jobs: one function per query, each taking ``(spark, source_dir)``.

``source_dir`` holds the tables as ``<name>.parquet``: ``documents`` (``doc_id``, ``text``, ``lang``,
``source``), ``pages`` (``page_id``, ``url``), ``benchmark`` (``item_id``, ``text``) and ``embeddings``
(``vec_id``, ``embedding``). Each function sets the parameters used in production and reduces an
operator's result to one compact row per document; the operators return texts and spans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from layercake.llm import (
    centroids, decontamination, language, lines, manifest, mixing, scoring, sharding, simhash, suffix_array, suffix_trees, topk, url_filters,
)

#: Rules for page URLs: a rule covers its host, all subdomains and every path below its own.
URL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]
BENCHMARK_WINDOW = 10
SIMHASH_SHINGLE = 3
SIMHASH_DISTANCE = 2
SOURCE_WEIGHTS = [5, 2, 1]
MIX_SHARE = 1.5
MOST_REPEATS = 2
SHARDS = 8
PASSAGE_WORDS = 35
REPEATED_BYTES = 50
SHORTEST_LINE = 10
CLUSTERS = 40
CLUSTER_ROUNDS = 5


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def id_fold(key: Column, folds: int) -> Column:
    """A document's fold: the CRC-32 of its id as text, modulo ``folds``."""
    return F.pmod(F.crc32(key.cast("string").cast("binary")), F.lit(folds))


def language_model_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every document with a language model; a fifth of the documents is held out from training."""
    docs = table(spark, source_dir, "documents")
    held_out = F.coalesce(id_fold(F.col("doc_id"), 5) == 1, F.lit(False))
    docs = docs.select("doc_id", "text", held_out.alias("held_out"), (~held_out).alias("trains"))
    return scoring.score_documents(docs, "trains").drop("text", "trains")


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict every document's language; a quarter of the documents is held out from training."""
    docs = table(spark, source_dir, "documents")
    held_out = F.coalesce(id_fold(F.col("doc_id"), 4) == 2, F.lit(False))
    network = language.learn_languages(docs.where(~held_out))
    return language.predict_languages(docs.select("doc_id", "text", held_out.alias("held_out")), network).select(
        "doc_id", "held_out", "lang_pred", "score")


def page_url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Allow or block every crawled page by the host and path of its URL."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filters.filter_urls(table(spark, source_dir, "pages").select("page_id", "url"), rules).select(
        "page_id", "host", "path", "rule", "verdict")


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group documents whose SimHash fingerprints are nearly equal."""
    return simhash.near_duplicates(table(spark, source_dir, "documents"), SIMHASH_SHINGLE, SIMHASH_DISTANCE)


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count each document's words that lie in passages shared with benchmark items."""
    docs = table(spark, source_dir, "documents").select("doc_id", "text")
    found = decontamination.find_contamination(docs, table(spark, source_dir, "benchmark"), BENCHMARK_WINDOW)
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"])
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"))


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Decide how many words of every document a training mix takes, by source weight."""
    docs = table(spark, source_dir, "documents").select("doc_id", "text", "source")
    return mixing.mix_sources(docs, SOURCE_WEIGHTS, MIX_SHARE, MOST_REPEATS).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"))


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Place every document in one of eight shards of nearly equal bytes."""
    text = F.coalesce("text", F.lit(""))
    docs = table(spark, source_dir, "documents").select("doc_id", sharding.text_bytes().alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return sharding.shard_by_bytes(docs, SHARDS, F.col("size")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the five highest inner products for every fiftieth embedding, exactly."""
    vectors = table(spark, source_dir, "embeddings").select(
        F.col("vec_id").alias("id"), topk.whole_vectors(F.col("embedding"), 256).alias("vector"))
    return topk.top_k(vectors, vectors.where("id % 50 = 0"), 5).withColumnRenamed("id", "vec_id")


def documents_without_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove every copy of a passage of 35 words that the corpus holds more than once."""
    docs = table(spark, source_dir, "documents").select("doc_id", "text")
    return _digest(suffix_trees.remove_repeated_passages(docs, PASSAGE_WORDS), "n_words").drop("n_spans")


def documents_without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove text of 50 bytes or more that a document with a smaller id already has."""
    docs = table(spark, source_dir, "documents").select("doc_id", "text")
    return _digest(suffix_array.remove_repeated_text(docs, REPEATED_BYTES), "n_bytes")


def documents_without_repeated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove lines of 10 characters or more that a document with a smaller id already has."""
    docs = table(spark, source_dir, "documents").select("doc_id", "text")
    return lines.drop_repeated_lines(docs, SHORTEST_LINE).select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))


def document_manifest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Prove every document against the corpus's hash tree, with a seventh of them altered by one character count."""
    docs = table(spark, source_dir, "documents")
    record = lambda n_chars: manifest.record_digest([F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text")])
    altered = F.coalesce(id_fold(F.col("doc_id"), 7) == 0, F.lit(False))
    records = docs.select("doc_id", "lang", record(F.col("n_chars")).alias("leaf"), F.when(altered, record(F.col("n_chars") + 1)).alias("altered"))
    return manifest.verify_records(records.withColumn("found", F.coalesce("altered", "leaf")), "leaf", "found").select(
        "doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified")


def vector_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group the embeddings around 40 centroids, started from vectors that a hash of their id picks."""
    first = F.sha2(F.concat(F.lit("2:"), F.col("vec_id").cast("string")), 256)
    found = centroids.cluster_vectors(table(spark, source_dir, "embeddings").select("vec_id", "embedding"), CLUSTERS, CLUSTER_ROUNDS, 64, 256, first)
    return found.select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256).alias("centroid_sha256"))


def _digest(cleaned: DataFrame, size: str) -> DataFrame:
    n_removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"])
    return cleaned.select(
        "doc_id", F.col("n_symbols").alias(size), n_removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))
