"""Exact top-k search by inner product."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from layercake.session import materialize

#: Vectors in a tile of queries and in a tile of candidates: one product takes 32 MB.
QUERY_TILE = 1024
SHARD_TILE = 4096


def whole_vectors(vectors: Column, scale: float) -> Column:
    """``floor(scale * x)`` of every component; NULL if the vector or a component is NULL, NaN or infinite."""
    bad = F.exists(vectors, lambda x: F.coalesce(F.isnan(x) | (F.abs(x) == float("inf")), F.lit(True)))
    return F.when(~bad, F.transform(vectors, lambda x: F.floor(x.cast("double") * scale)))


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width), np.int64)
    for row, v in zip(out, vectors, strict=True):
        row[: len(v)] = v
    return out


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer products: in floating point while every sum fits its 53 bits."""
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    if largest < 2.0**53:
        return (a.astype(np.float64) @ b.astype(np.float64).T).astype(np.int64)
    return a @ b.T


def _best_of_tile(queries: pd.DataFrame, shard: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k best candidates of one shard tile for each query of one query tile."""
    width = max(queries["vector"].map(len).max(), shard["vector"].map(len).max())
    shard = shard.sort_values("id")
    ids = shard["id"].to_numpy()
    scores = _products(_matrix(queries["vector"], width), _matrix(shard["vector"], width))
    out = []
    for query, query_id, row in zip(queries["query"], queries["id"], scores, strict=True):
        at = np.flatnonzero(ids != query_id)
        if len(at) > k:
            at = at[row[at] >= np.partition(row[at], -k)[-k]]
        at = at[np.argsort(-row[at], kind="stable")][:k]
        out.append(pd.DataFrame({"query": np.full(len(at), query), "query_id": np.full(len(at), query_id), "id": ids[at], "score": row[at]}))
    return pd.concat(out)


def top_k(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product for every row of ``queries``.

    Both have ``id`` (long) and ``vector`` (array of long). Returns ``query_id``, ``rank`` from 1,
    ``id`` and ``score``; ties go to the smaller id, rows with the query's own id are never results,
    and fewer than ``k`` others give fewer rows.

    Queries and candidates are cut into tiles. Each pair of tiles is one matrix product that
    keeps ``k`` candidates per query; the short lists are then merged per query. Rows with a
    NULL id or vector take no part, of repeated ids each row counts (as a query, with ``k`` results of
    its own), and a shorter vector counts as padded with zeros.
    """
    vectors, queries = (d.dropna(subset=["id", "vector"]).select("id", "vector") for d in (vectors, queries))
    queries = materialize(queries.withColumn("query", F.monotonically_increasing_id()))
    shard_tiles, query_tiles = (max(1, -(-d.count() // tile)) for d, tile in ((vectors, SHARD_TILE), (queries, QUERY_TILE)))
    tile = lambda key, n: F.pmod(F.xxhash64(key), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asked = queries.withColumn("query_tile", tile("query", query_tiles)).withColumn("shard_tile", every(shard_tiles))
    shards = vectors.withColumn("shard_tile", tile("id", shard_tiles)).withColumn("query_tile", every(query_tiles))

    pair = ["query_tile", "shard_tile"]
    lists = asked.groupBy(*pair).cogroup(shards.groupBy(*pair)).applyInPandas(
        lambda q, s: _best_of_tile(q, s, k) if len(q) and len(s) else pd.DataFrame({"query": [], "query_id": [], "id": [], "score": []}, dtype="int64"),
        "query long, query_id long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))
    return lists.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
