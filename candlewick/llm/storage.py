"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from candlewick.session import CHECKPOINT_DIR_KEY


def shared_folder(spark: SparkSession) -> str:
    """The folder of ``spark.checkpoint.dir``; a local session without one gets its own."""
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"{CHECKPOINT_DIR_KEY} must name a folder that all executors share")
    root = tempfile.mkdtemp(prefix="run-")
    spark.conf.set(CHECKPOINT_DIR_KEY, root)
    return root


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once as Parquet and read back, so later steps neither
    recompute it nor depend on the executors that made it."""
    path = os.path.join(shared_folder(df.sparkSession), f"text-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
