"""Session-level helpers: scratch locations and recommended settings."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Taken from the SparkContext's checkpoint directory, else from the
    ``spark.checkpoint.dir`` setting.  Intermediate tables that cut lineage are
    written below it, so they survive the loss of any executor.  Only a local
    (single-machine) session without one gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root and sc.master.startswith("local"):
        # A single-machine session: every executor thread shares this host's disk.
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="stratum-checkpoints-"))
        root = sc.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "No checkpoint directory: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to a folder shared by all executors"
        )
    return root.rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, never reused folder below the checkpoint root."""
    return f"{checkpoint_root(spark)}/stratum/{purpose}-{uuid.uuid4().hex}"


RECOMMENDED_CONF = {
    # Re-plan at runtime: coalesce small shuffles, turn small sides into
    # broadcasts and split skewed join partitions (one company may carry a
    # large share of all reviews and policies).
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def tune(spark: SparkSession) -> SparkSession:
    """Apply the runtime SQL settings the warehouse jobs are written for."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark
