"""Session settings the jobs rely on.

The jobs never build their own SparkSession; they take the caller's and read two settings
from it: the shared checkpoint folder (``spark.checkpoint.dir``), used to cut lineage where a
plan must be evaluated exactly once, and the warehouse root where layers are stored.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    # Runtime re-planning: coalesce small shuffle partitions, split skewed join partitions
    # (one customer places about a tenth of all order lines), switch to broadcast when a
    # side turns out small at run time.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Let Spark remove checkpoint files of numbered dimensions once nothing references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session; it must be set by the cluster or caller."""
    try:
        sc = spark.sparkContext
    except Exception:
        # A remote (Spark Connect) session: the server's own checkpoint folder applies.
        return spark.conf.get("spark.checkpoint.dir", "")
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    # Unset: fall back to a folder of the warehouse, which every executor can reach.
    fallback = warehouse_root(spark) + "/_checkpoints"
    sc.setCheckpointDir(fallback)
    return sc.getCheckpointDir() or fallback


def warehouse_root(spark: SparkSession) -> str:
    """Root folder of the warehouse layers.

    ``spark.layercake.warehouse.root`` if the session sets it, else a ``layercake`` folder under the
    session's ``spark.sql.warehouse.dir`` (the cluster's shared warehouse location).
    """
    root = spark.conf.get("spark.layercake.warehouse.root", None)
    if root:
        return root.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/layercake"


def materialize(df):
    """Evaluate ``df`` once and cut its lineage with a reliable checkpoint in the shared
    checkpoint folder, so plans that read it several times do not recompute its inputs."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
