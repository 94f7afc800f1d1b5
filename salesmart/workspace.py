"""Shared working folders.

Jobs that must cut lineage or stage rows write under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), never to a machine-local temporary folder. Only in local mode, when
no folder is configured, a fresh local one is created for the session.
"""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; set to a new local folder only in local mode when unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return sc.getCheckpointDir() or current
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    local = tempfile.mkdtemp(prefix="salesmart-checkpoints-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def new_folder(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the checkpoint root (not created yet)."""
    root = checkpoint_root(spark)
    return f"{root.rstrip('/')}/{label}-{uuid.uuid4().hex}"


def materialise(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the reliable checkpoint folder and cut its lineage, so that later
    writes see a fixed set of rows even if sources change or tasks are retried."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
