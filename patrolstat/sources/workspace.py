"""Where jobs put their outputs and intermediate tables when the caller names no folder.

On a cluster, ``spark.checkpoint.dir`` names a folder every executor can reach (HDFS, an
object store); outputs go below it. Only a local-mode session without that setting gets a
fresh local temporary folder, which is then registered as its checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def _checkpoint_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a folder shared by all executors"
        )
    root = tempfile.mkdtemp(prefix="patrolstat-")
    sc.setCheckpointDir(root)
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, registered with the SparkContext so that
    ``DataFrame.checkpoint`` can write below it."""
    root = _checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path for one job run, below the session's checkpoint folder."""
    return f"{_checkpoint_root(spark)}/patrolstat/{name}-{uuid.uuid4().hex[:12]}"
