"""Session settings the library relies on.

Calendar arithmetic (dates, New York wall-clock time) runs in the session
time zone, so every job pins it to UTC. Streaming checkpoints and lineage
cuts live under the folder the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC; all stored instants are UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the cluster.

    Raises when the session has none: a job that must survive lost
    executors cannot fall back to a machine-local folder.
    """
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_DIR_KEY} is not set; point it at a shared folder")
    return root


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint root."""
    return os.path.join(checkpoint_root(spark), job, uuid.uuid4().hex)


def computed_once(rows: DataFrame, job: str) -> DataFrame:
    """``rows`` written to a fresh folder and read back, for results with several uses."""
    path = run_folder(rows.sparkSession, job)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
