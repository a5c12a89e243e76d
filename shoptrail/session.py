"""Spark session setup and execution helpers."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# These only affect performance and display. Results are the same in any session and any time zone.
SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Micro-batches and iterations repeat the same plans, so they should hit the codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every expression slows the planning of each micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Upload only each micro-batch's state changes to the checkpoint.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Otherwise every partition preallocates megabytes of disk, regardless of its state size.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
_STATE_UNLOAD_SETTINGS = {"spark.sql.streaming.stateStore.unloadOnCommit": "true"}
_settings_lock = threading.Lock()


def build_session(
    app_name: str = "shoptrail", overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. The launcher configures the master and resources."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SETTINGS, **(overrides or {})})
        .getOrCreate()
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently to make use of idle cores.

    Returns their results in order. If one fails, the others finish before its error is raised.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for reuse across actions within the context. Lost partitions are recomputed."""
    if rows.is_cached:
        yield rows
        return
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def _override_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def state_on_disk(spark: SparkSession, keep_open: bool = True) -> Iterator[None]:
    """Use the RocksDB state store for streams started in this context, so state can exceed executor memory.

    Every open store holds off-heap memory, even for a while after its stream has stopped. With
    ``keep_open=False`` each task closes its store, which suits a few large micro-batches better than many small ones.

    A stream copies the session's settings when it starts, so the original settings can be restored on exit.
    """
    with _settings_lock, _override_settings(
        spark,
        (
            _ROCKSDB_STATE_SETTINGS
            if keep_open
            else _ROCKSDB_STATE_SETTINGS | _STATE_UNLOAD_SETTINGS
        ),
    ):
        yield


@contextmanager
def settled(batch: DataFrame) -> Iterator[DataFrame]:
    """Fully materialize and cache a stateful stream's micro-batch, so its state is updated once.

    Stateful streams disable adaptive query execution. This context re-enables it so joins can handle skewed keys.
    """
    with _override_settings(
        batch.sparkSession, {"spark.sql.adaptive.enabled": "true"}
    ), cached(batch):
        batch.count()
        yield batch
