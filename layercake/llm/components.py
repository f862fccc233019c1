"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layercake.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each node of ``links`` (``a``, ``b``: long) is connected to.

    Returns ``node`` and ``component``. Every round points the neighbours of a node at the
    smallest of them, first those above the node and then those below, until each component is
    a star around its smallest node; the number of rounds grows with the logarithm of the
    longest path. Links are only joined with one minimum per node, so a node with very many
    links is never gathered in one place.
    """
    links = materialize(_ordered(links.select("a", "b")))
    state = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        stars = _ordered(both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")))
        # Each node above its neighbours keeps the smallest and hands it to the others.
        least = stars.groupBy("a").agg(F.min("b").alias("least"))
        links = materialize(_ordered(stars.join(least, "a").select(
            F.explode(F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("l")).select("l.*")))
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    found = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return found.unionByName(found.select(F.col("component").alias("node"), "component").distinct())


def _ordered(links: DataFrame) -> DataFrame:
    """Distinct links with the larger node first; a node's link to itself is dropped."""
    return links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
