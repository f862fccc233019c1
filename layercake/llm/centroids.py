"""Group vectors around centroids, with exact whole-number distances."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layercake.llm.common import store, with_outputs
from layercake.llm.topk import whole_vectors

#: Components are held within this size, so that every squared distance fits 64 bits.
LARGEST = 2**27


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    return vectors.flatten().to_numpy().astype(np.int64).reshape(-1, width)


def nearest_centroid(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's nearest centroid (ties: the smaller number) and its squared distance.

    Every dimension has a table with one row for each value that occurs in it and one column for
    each centroid, holding their squared difference. Distances are sums of rows of these tables.
    """
    largest = int(max(np.abs(vectors).max(initial=0), np.abs(centroids).max(initial=0)))
    small = 4 * largest**2 * vectors.shape[1] < 2**31
    distances = np.zeros((len(vectors), len(centroids)), np.int32 if small else np.int64)
    for column, centres in zip(vectors.T, centroids.T, strict=True):
        values, at = np.unique(column, return_inverse=True)
        table = np.square(values[:, None] - centres).astype(distances.dtype)
        distances += table[at]
    cluster = distances.argmin(axis=1)
    return cluster, distances[np.arange(len(vectors)), cluster].astype(np.int64)


def _sums(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Per centroid: the number of its vectors (``place`` -1) and the sum of every component."""
    count, width = centroids.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((count, width + 1), np.int64)
        for batch in batches:
            found = _matrix(batch["vector"], width)
            cluster, _ = nearest_centroid(found, centroids)
            order = np.argsort(cluster, kind="stable")
            present, starts = np.unique(cluster[order], return_index=True)
            sums[present, 1:] += np.add.reduceat(found[order], starts, axis=0) if len(found) else 0
            sums[:, 0] += np.bincount(cluster, minlength=count)
        used = np.flatnonzero(sums[:, 0])
        yield pa.RecordBatch.from_arrays([
            pa.array(np.repeat(used, width + 1).astype(np.int32)), pa.array(np.tile(np.arange(-1, width), len(used)).astype(np.int32)),
            pa.array(sums[used].ravel())], ["cluster", "place", "total"])

    partial = vectors.select("vector").mapInArrow(add_up, "cluster int, place int, total long")
    return partial.groupBy("cluster", "place").agg(F.sum("total").alias("total"))


def cluster_vectors(rows: DataFrame, clusters: int, rounds: int, width: int, scale: float, first: Column, vector: str = "embedding") -> DataFrame:
    """Add ``cluster``, ``distance`` (squared), ``centroid``, ``cluster_inertia`` and ``inertia`` to the vectors.

    Components become ``floor(scale * x)``. The ``clusters`` vectors that sort lowest by ``first`` are the first
    centroids. Each round moves every centroid to the mean of its nearest vectors, rounded down; one
    without vectors stays. Vectors are then assigned once more. Both inertias are sums of squared distances.

    Tasks add up their own vectors, so that a round shuffles one sum for each task, centroid and
    component, and the driver sees the centroids only.

    Only vectors of ``width`` finite components are returned; NULLs take no part. Components beyond 2**27 in
    size count as 2**27. With fewer vectors than clusters, each is a centroid. Repeated rows and ids count
    each time, an empty table gives an empty table, and input columns named like an output are replaced.
    """
    bounded = F.transform(whole_vectors(F.col(vector), scale), lambda x: F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), x)).cast("int"))
    vectors = store(rows.select(F.struct("*").alias("row"), first.alias("first"), bounded.alias("vector")).where(F.size("vector") == width))
    start = vectors.select("first", "vector").orderBy(F.asc_nulls_last("first"), "vector").limit(clusters).collect()
    centroids = np.array([r.vector for r in start], np.int64).reshape(-1, width)
    for _ in range(rounds if start else 0):
        sums = np.zeros((len(centroids), width + 1), np.int64)
        for r in _sums(vectors, centroids).collect():  # at most clusters * (width + 1) rows
            sums[r.cluster, r.place + 1] = r.total
        used = sums[:, 0] > 0
        centroids[used] = sums[used, 1:] // sums[used, :1]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster, distance = nearest_centroid(_matrix(batch["vector"], width), centroids)
            yield pa.RecordBatch.from_arrays([batch["row"], pa.array(cluster.astype(np.int32)), pa.array(distance)], ["row", "cluster", "distance"])

    schema = vectors.select("row", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")).schema
    assigned = store(vectors.select("row", "vector").mapInArrow(assign, schema))
    inertia = {r.cluster: r.total for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}  # a row per centroid
    about = rows.sparkSession.createDataFrame(
        [(n, c.tolist(), inertia.get(n, 0), sum(inertia.values())) for n, c in enumerate(centroids)],
        "cluster int, centroid array<long>, cluster_inertia long, inertia long")
    return with_outputs("row", assigned.join(F.broadcast(about), "cluster"), ["cluster", "distance", "centroid", "cluster_inertia", "inertia"], rows)
