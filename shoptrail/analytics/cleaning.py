"""Cleaning of raw behavior rows: completeness checks, date range filtering and deduplication."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.domain import BEHAVIOR_COLUMNS, DAY, EXPORT_DAYS, ID_COLUMNS, DayRange
from shoptrail.functions.text import all_non_empty
from shoptrail.functions.times import utc_day, format_utc_timestamp, is_within_days


def is_complete() -> Column:
    """Check that none of a behavior row's five fields is null or empty."""
    return (
        all_non_empty(*ID_COLUMNS, "behavior_type")
        & F.col("behavior_timestamp").isNotNull()
    )


def with_dates(df: DataFrame) -> DataFrame:
    """Add the formatted UTC timestamp as ``behavior_date``, and the UTC ``day``."""
    return df.withColumns({"behavior_date": format_utc_timestamp(), "day": utc_day()})


def deduplicate_behaviors(df: DataFrame) -> DataFrame:
    """Deduplicate on user, item, category, type and timestamp, and add the date columns."""
    return with_dates(df.select(*BEHAVIOR_COLUMNS).distinct())


def deduplicate_behaviors_by_day(
    df: DataFrame, days: DayRange = EXPORT_DAYS
) -> DataFrame:
    """Deduplicate like ``deduplicate_behaviors``, for output that is partitioned by day.

    Each day's rows are hashed across a dedicated range of partitions, so each task handles one day and writes one
    file. The day range is known, so unlike range partitioning this needs no sampling pass over the input. Rows
    outside the range share the same partitions. Every day gets the same number of partitions, so the range should
    not be much wider than the data.
    """
    day_count = len(list(days))
    partitions_per_day = math.ceil(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) / day_count
    )
    day_index = F.pmod(F.floor(F.col("behavior_timestamp") / DAY), F.lit(day_count))
    partition_id = (
        (
            day_index * partitions_per_day
            + F.pmod(F.hash(*BEHAVIOR_COLUMNS), F.lit(partitions_per_day))
        )
        .cast("int")
        .alias("task")
    )
    partitioned = df.select(*BEHAVIOR_COLUMNS, partition_id).repartitionById(
        day_count * partitions_per_day, "task"
    )
    return with_dates(partitioned.distinct().drop("task"))


def filter_valid_behaviors(
    raw_behaviors: DataFrame, days: DayRange = EXPORT_DAYS
) -> DataFrame:
    """Keep complete rows within ``days`` and add the date columns. Does not deduplicate."""
    return with_dates(
        raw_behaviors.select(*BEHAVIOR_COLUMNS).filter(
            is_complete() & is_within_days(days)
        )
    )


def clean_behaviors(
    raw_behaviors: DataFrame, days: DayRange = EXPORT_DAYS
) -> DataFrame:
    """Return the valid rows, deduplicated. Unknown behavior types and unlisted categories are kept."""
    return deduplicate_behaviors(filter_valid_behaviors(raw_behaviors, days))


def rejected_lines(parsed_lines: DataFrame, days: DayRange = EXPORT_DAYS) -> DataFrame:
    """Return the parsed CSV lines that cleaning drops, each with the first applicable rejection reason.

    Among identical lines, the one with the smallest ``line_id`` is kept and the others are duplicates.
    Finding it with an aggregate and joining on ``line_id`` avoids skew when a line is heavily duplicated.
    """
    validation_error = (
        F.when(
            ~all_non_empty(*ID_COLUMNS, "behavior_type", "timestamp_text"), "incomplete"
        )
        .when(F.col("behavior_timestamp").isNull(), "bad_timestamp")
        .when(~is_within_days(days), "out_of_range")
    )
    validated = parsed_lines.withColumn("fault", validation_error)
    accepted = (
        validated.filter(F.col("fault").isNull())
        .groupBy(*BEHAVIOR_COLUMNS)
        .agg(F.min("line_id").alias("line_id"))
    )
    return validated.join(accepted, "line_id", "left_anti").select(
        "line_id",
        "file_name",
        F.coalesce("fault", F.lit("duplicate")).alias("reason"),
        "line_text",
    )
