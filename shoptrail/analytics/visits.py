"""Sessionization of user activity and detection of bot-like bursts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.analytics.cleaning import deduplicate_behaviors
from shoptrail.domain import BEHAVIORS, MINUTE, SESSION_GAP
from shoptrail.functions.counters import sum_columns, type_counts
from shoptrail.functions.times import round_down
from shoptrail.operators.joins import join_lookup
from shoptrail.sources.scratch import materialize

_ROWS_PER_SORT = 100_000
_BEFORE_ANY_TIME = -(2**62)


def with_session_no(slots: DataFrame, gap_seconds: int) -> DataFrame:
    """Number each user's sessions from 1, given one ``user_id, start, end`` row per time slot.

    Slots are ``gap_seconds`` long, so a slot never spans two sessions. The window can therefore run over slots
    instead of raw rows, and even the most active user has at most 48 slots per day at the default gap.
    """
    user_window = Window.partitionBy("user_id").orderBy("start")
    is_same_session = F.col("start") - F.lag("end").over(user_window) <= gap_seconds
    return slots.withColumn(
        "session_no",
        F.sum(F.when(is_same_session, 0).otherwise(1)).over(user_window).cast("int"),
    )


def _busy_users(behaviors: DataFrame, tasks: int) -> DataFrame:
    """Find skewed users, whose rows (including duplicates) exceed the sort limit or 25% of an average partition."""
    row_counts = behaviors.groupBy("user_id").count()
    rows_per_task = row_counts.agg(F.sum("count") / tasks).scalar()
    return materialize(
        row_counts.filter(
            F.col("count") > F.least(rows_per_task / 4, F.lit(_ROWS_PER_SORT))
        ).select("user_id")
    )


def _sessionize_by_sorting(
    behaviors: DataFrame, gap_seconds: int, tasks: int
) -> DataFrame:
    """Sessionize non-skewed users with a single shuffle by user, treating each row as its own slot."""
    # Rows with a null timestamp form a first session, which is numbered but excluded from the output.
    event_second = F.coalesce(
        F.col("behavior_timestamp").cast("long"), F.lit(_BEFORE_ANY_TIME)
    )
    partitioned = behaviors.filter(F.col("user_id").isNotNull()).repartition(
        tasks, "user_id"
    )
    return (
        with_session_no(
            deduplicate_behaviors(partitioned).withColumns(
                {"start": event_second, "end": event_second}
            ),
            gap_seconds,
        )
        .filter(F.col("start") > _BEFORE_ANY_TIME)
        .groupBy("user_id", "session_no")
        .agg(
            F.min("start").alias("start_second"),
            F.max("start").alias("end_second"),
            F.count("*").alias("row_count"),
            F.size(F.collect_set("item_id")).cast("long").alias("item_count"),
            *type_counts(),
        )
    )


def _sessionize_by_slots(behaviors: DataFrame, gap_seconds: int) -> DataFrame:
    """Sessionize users with any number of rows. Only a user's per-slot aggregates are shuffled to a single task."""
    event_second = F.col("behavior_timestamp").cast("long")
    slot_items = materialize(
        deduplicate_behaviors(behaviors)
        .groupBy(
            "user_id", round_down(event_second, gap_seconds).alias("slot"), "item_id"
        )
        .agg(
            F.min(event_second).alias("start"),
            F.max(event_second).alias("end"),
            F.count("*").alias("row_count"),
            *type_counts(),
        )
    )
    slots = slot_items.groupBy("user_id", "slot").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    session_numbers = materialize(
        with_session_no(slots, gap_seconds).select("user_id", "slot", "session_no")
    )
    return (
        join_lookup(slot_items, session_numbers, ["user_id", "slot"])
        .groupBy("user_id", "session_no")
        .agg(
            F.min("start").alias("start_second"),
            F.max("end").alias("end_second"),
            *sum_columns("row_count"),
            F.count_distinct("item_id").alias("item_count"),
            *sum_columns(*BEHAVIORS),
        )
    )


def sessionize(behaviors: DataFrame, gap_seconds: int = SESSION_GAP) -> DataFrame:
    """Return one row per session with its time range and row, distinct item and behavior counts. Ignores duplicates.

    A session ends after more than ``gap_seconds`` of inactivity and has no maximum length. Most users' rows are
    shuffled once. Only skewed users incur the extra shuffles that keep their rows distributed across tasks.
    """
    # Each task deduplicates, sorts and aggregates, so double the partition count to halve the rows it holds.
    tasks = 2 * int(behaviors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    skewed_users = _busy_users(behaviors, tasks)
    regular_rows, skewed_rows = (
        join_lookup(behaviors, skewed_users, ["user_id"], how)
        for how in ("left_anti", "left_semi")
    )
    return _sessionize_by_sorting(regular_rows, gap_seconds, tasks).unionByName(
        _sessionize_by_slots(skewed_rows, gap_seconds)
    )


def _find_burst_candidates(
    behaviors: DataFrame, window_seconds: int, min_rows: int
) -> DataFrame:
    """Find users who may have a burst.

    A sliding window overlaps at most two tumbling windows, so one of them holds at least half its rows.
    """
    tumbling_counts = behaviors.groupBy(
        "user_id", round_down("behavior_timestamp", window_seconds)
    ).count()
    return materialize(
        tumbling_counts.filter(2 * F.col("count") >= min_rows)
        .select("user_id")
        .distinct()
    )


def detect_bursts(
    behaviors: DataFrame, window_seconds: int = MINUTE, min_rows: int = 30
) -> DataFrame:
    """Find users with at least ``min_rows`` rows within ``window_seconds``, and their earliest peak window.

    Ignores duplicates. A coarse pre-filter excludes nearly all users. The remaining rows are counted per second,
    and the sliding sum runs over time buckets 60 windows long, each padded with the seconds just before it. A
    task therefore sorts at most ``61 * window_seconds`` rows per user and bucket.
    """
    candidate_rows = join_lookup(
        behaviors,
        _find_burst_candidates(behaviors, window_seconds, min_rows),
        ["user_id"],
        "left_semi",
    )
    event_second = F.col("second")
    bucket_seconds = 60 * window_seconds
    event_bucket = round_down(event_second, bucket_seconds)
    last_bucket = round_down(event_second + window_seconds - 1, bucket_seconds)
    sliding_window = (
        Window.partitionBy("user_id", "stretch")
        .orderBy(event_second)
        .rangeBetween(1 - window_seconds, 0)
    )
    return (
        deduplicate_behaviors(candidate_rows)
        .groupBy("user_id", F.col("behavior_timestamp").cast("long").alias("second"))
        .count()
        .withColumn(
            "stretch",
            F.explode(F.sequence(event_bucket, last_bucket, F.lit(bucket_seconds))),
        )
        .withColumn("recent_rows", F.sum("count").over(sliding_window))
        .filter(F.col("stretch") == event_bucket)
        .groupBy("user_id")
        .agg(
            F.max("recent_rows").alias("peak_rows"),
            F.max_by(event_second, F.struct("recent_rows", -event_second)).alias(
                "peak_second"
            ),
            F.sum("count").alias("row_count"),
        )
        .filter(F.col("peak_rows") >= min_rows)
    )
