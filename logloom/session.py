"""Session helpers: the shared storage root and the settings jobs expect."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession


# Part of every stored table's path.  Raise it when the layout or the meaning of
# stored tables changes, so that none written before is resumed from.
STORE_LAYOUT_VERSION = "4"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Materialized tables, lineage cuts and streaming checkpoints all live under
    it, so every executor (and a restarted driver) sees them.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def store_root(spark: SparkSession, data_dir: str, purpose: str = "store") -> str:
    """Stable per-input folder under the checkpoint root.

    The same input folder always maps to the same store, which lets a job
    that was stopped resume where it left off.
    """
    key = hashlib.sha1((data_dir if "://" in data_dir else os.path.abspath(data_dir)).encode("utf-8")).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/logloom-{STORE_LAYOUT_VERSION}/{purpose}/{key}"


def recommended_conf(shuffle_partitions: int) -> dict[str, str]:
    """Settings the jobs are designed for (AQE on, UTC, no UI)."""
    return {
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        "spark.ui.enabled": "false",
    }
