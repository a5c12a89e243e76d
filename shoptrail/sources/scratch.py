"""Scratch space on the cluster's shared storage."""

from __future__ import annotations

import re
import tempfile
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

_scratch_root_lock = threading.Lock()


def scratch_root(spark: SparkSession) -> str:
    """This application's own folder inside the one named by ``spark.checkpoint.dir``.

    Only a single-machine session may fall back on a temporary folder when the setting is absent.
    """
    sc = spark.sparkContext
    with _scratch_root_lock:
        checkpoint_dir = (
            spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        )
        if not checkpoint_dir:
            if not re.fullmatch(r"local(\[.*\])?", sc.master):
                raise ValueError(
                    "set spark.checkpoint.dir to a folder that all executors can reach"
                )
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="shoptrail-"))
            checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/shoptrail-{sc.applicationId}"


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path on shared storage."""
    return f"{scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to shared storage and read it back.

    This truncates the lineage in a way that survives executor loss, and gives the optimizer accurate size
    statistics, which it needs to choose between a broadcast join and a shuffle join.
    """
    path = scratch_path(df.sparkSession, "step")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
