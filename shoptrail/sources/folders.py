"""List and create directories on any file system that Spark can read.

PySpark has no API for this, so these helpers use the Hadoop FileSystem client in Spark's JVM.
"""

from __future__ import annotations

import re

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def path_exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists."""
    filesystem, path = _resolve_hadoop_path(spark, location)
    return filesystem.exists(path)


def make_folder(spark: SparkSession, location: str) -> None:
    """Create a directory and its parents if they do not exist."""
    filesystem, path = _resolve_hadoop_path(spark, location)
    filesystem.mkdirs(path)


def entry_names(spark: SparkSession, location: str) -> list[str]:
    """Return a directory's entry names, or an empty list if it does not exist. Names are truncated at a comma."""
    filesystem, path = _resolve_hadoop_path(spark, location)
    if not filesystem.exists(path):
        return []
    entries = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        filesystem.listStatus(path)
    )
    # Fetch all entries as one string, because a JVM call per entry is too slow for a large directory.
    entries_text = getattr(spark._jvm, "org.apache.commons.lang3.ArrayUtils").toString(
        entries
    )
    return re.findall(r"/([^/,]+)[,}]", entries_text)
