"""Streaming ingestion of behavior CSV files from a landing directory.

The deduplication state tracks every row and each day's visitors, so micro-batches do not need to scan the behavior
table. This assumes no other job writes to the table. After an external write, restarting begins a new run whose
first batch rebuilds the state from the table and the directory and recomputes the daily metrics.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoptrail.analytics.cleaning import is_complete, filter_valid_behaviors, with_dates
from shoptrail.domain import BEHAVIOR_COLUMNS, DAY, EXPORT_DAYS, DayRange
from shoptrail.functions.counters import type_counts
from shoptrail.functions.times import round_down
from shoptrail.jobs.deliveries import insert_missing
from shoptrail.sources.csv_files import stream_behavior_csv
from shoptrail.sources.warehouse import Warehouse
from shoptrail.streaming.runner import (
    DEFAULT_INTERVAL,
    MicroBatch,
    start_stream,
    updating_state,
)

_JOB = "csv-after-{}"


def _last_external_version(warehouse: Warehouse) -> int:
    """Return the last behavior table version written by another job. It identifies the subsequent ingestion run."""
    label_match = re.fullmatch(_JOB.format(r"(\d+)_\d+"), warehouse.behavior.label())
    return int(label_match[1]) if label_match else warehouse.behavior.version()


def _deduplicate_events_and_users(events: DataFrame) -> DataFrame:
    """Return the distinct events, plus one row per user and day with a null ``behavior_type``."""
    is_event = F.col("is_row")
    events_and_users = events.withColumn(
        "is_row", F.explode(F.lit([True, False]))
    ).select(
        "user_id",
        *(
            F.when(is_event, F.col(name)).alias(name)
            for name in ("item_id", "category_id", "behavior_type")
        ),
        F.when(is_event, F.col("behavior_timestamp")).otherwise(
            round_down("behavior_timestamp", DAY)
        ),
    )
    return with_dates(events_and_users.toDF(*BEHAVIOR_COLUMNS).dropDuplicates())


@updating_state
def _load(batch: MicroBatch) -> None:
    warehouse = batch.warehouse
    if batch.job != _JOB.format(_last_external_version(warehouse)):
        raise RuntimeError(
            "another job wrote the behavior table; start the intake again to take that in"
        )
    new_events = batch.rows.filter(F.col("behavior_type").isNotNull()).hint(
        "rebalance", "day"
    )
    daily_increments = batch.rows.groupBy("day").agg(
        F.count("behavior_type").alias("row_count"),
        *type_counts(),
        F.count_if(F.col("behavior_type").isNull()).alias("uv"),
    )
    if batch.number:
        warehouse.behavior.append(new_events, batch.label)
        warehouse.daily_traffic.append(daily_increments, batch.label)
    else:
        insert_missing(warehouse.behavior, new_events, BEHAVIOR_COLUMNS, batch.label)
        warehouse.daily_traffic.replace(daily_increments, batch.label)


def start_csv_intake(
    warehouse: Warehouse,
    input_dir: str,
    days: DayRange = EXPORT_DAYS,
    files_per_batch: int = 10_000,
    interval: float | None = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Watch a directory, append new rows to the behavior table, and maintain exact ``daily_traffic`` counts."""
    version = _last_external_version(warehouse)
    existing = warehouse.behavior.stream(version).filter(is_complete())
    incoming = filter_valid_behaviors(
        stream_behavior_csv(warehouse.spark, input_dir, files_per_batch), days
    )
    events = incoming.select(*BEHAVIOR_COLUMNS).union(
        existing.select(*BEHAVIOR_COLUMNS)
    )
    return start_stream(
        _deduplicate_events_and_users(events),
        warehouse,
        _JOB.format(version),
        _load,
        interval,
    )
