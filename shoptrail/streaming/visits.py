"""Streaming sessionization that stays correct when a late message merges two sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.analytics.messages import is_valid_record
from shoptrail.analytics.visits import with_session_no
from shoptrail.domain import BEHAVIORS, MICROS_PER_SECOND, SESSION_GAP
from shoptrail.functions.counters import flag_increments, sum_columns
from shoptrail.functions.times import round_down
from shoptrail.sources.warehouse import Warehouse
from shoptrail.streaming.runner import MicroBatch

_SESSION_GAP_MICROS = SESSION_GAP * MICROS_PER_SECOND


def track_visits(batch: MicroBatch) -> None:
    """Update the first and last timestamp, record count and counters for each user and 30-minute bucket.

    A bucket never spans two sessions and its updates merge in any order, so sessionization needs no other state.
    """
    bucket_updates = batch.rows.filter(is_valid_record()).select(
        "user_id",
        round_down("sent_micros", _SESSION_GAP_MICROS).alias("slot"),
        F.col("sent_micros").alias("start"),
        F.col("sent_micros").alias("end"),
        F.lit(1).alias("record_count"),
        *flag_increments(),
    )
    batch.append(batch.warehouse.visit_slots, bucket_updates)


def live_sessions(warehouse: Warehouse) -> DataFrame:
    """Return all sessions, including open ones. Filters on ``user_id`` are pushed down to the stored buckets."""
    return (
        with_session_no(warehouse.visit_slots.read(), _SESSION_GAP_MICROS)
        .groupBy("user_id", "session_no")
        .agg(
            F.min("start").alias("start_micros"),
            F.max("end").alias("end_micros"),
            *sum_columns("record_count", *BEHAVIORS),
        )
        .drop("session_no")
    )
