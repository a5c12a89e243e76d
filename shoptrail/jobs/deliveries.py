"""Incrementally merge late-arriving deliveries and new category files into the stored tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.analytics.categories import merge_category_names
from shoptrail.analytics.cleaning import (
    deduplicate_behaviors_by_day,
    filter_valid_behaviors,
)
from shoptrail.analytics.counts import count_user_behaviors
from shoptrail.domain import BEHAVIOR_COLUMNS, EXPORT_DAYS, DayRange
from shoptrail.functions.counters import counter_total
from shoptrail.jobs.batch import get_last_counted_version
from shoptrail.operators.incremental import get_new_rows, day_partition_filter
from shoptrail.session import cached
from shoptrail.sources.csv_files import read_behavior_csv
from shoptrail.sources.scratch import materialize
from shoptrail.sources.tables import Table
from shoptrail.sources.warehouse import Warehouse


def insert_missing(
    table: Table, df: DataFrame, keys: Sequence[str], label: str
) -> DataFrame:
    """Append the rows of ``df`` that are not yet in the table and return the rows stored under ``label``.

    ``df`` must be deduplicated and have a ``day`` column. Only the matching day partitions of the table are read.
    """
    if not table.exists():
        return table.append(df, label)
    with cached(df):
        return table.append(
            get_new_rows(df, table.read().filter(day_partition_filter(df)), keys), label
        )


def stage_delivery(
    spark: SparkSession, csv_path: str, days: DayRange = EXPORT_DAYS
) -> DataFrame:
    """Clean and materialize a delivery so that its CSV files are parsed only once for the merge and its report."""
    return materialize(
        deduplicate_behaviors_by_day(
            filter_valid_behaviors(read_behavior_csv(spark, csv_path), days), days
        )
    )


def _build_delivery_label(delivery_df: DataFrame, name: str) -> str:
    """Build a label from the name, row count and checksum, so different rows under one name are a new delivery."""
    row_count, checksum = delivery_df.agg(
        F.count("*"), F.hex(F.bit_xor(F.xxhash64(*BEHAVIOR_COLUMNS)))
    ).first()
    return f"{name}-{row_count}-{checksum or 0}"


def merge_delivery(
    warehouse: Warehouse, delivery_df: DataFrame, name: str
) -> DataFrame:
    """Insert the cleaned rows that are not yet in the behavior table and return them.

    Idempotent: merging the same rows under the same ``name`` again returns the rows inserted by the first run.
    """
    return insert_missing(
        warehouse.behavior,
        delivery_df,
        BEHAVIOR_COLUMNS,
        _build_delivery_label(delivery_df, name),
    )


def apply_delivery(
    warehouse: Warehouse, delivery_df: DataFrame, name: str
) -> DataFrame:
    """Merge a delivery, increment the counters of the affected users and return the inserted rows.

    If the job fails between the two table writes, rerun it with the same name. Counters that have been
    rebuilt since the merge already include the delivery and are not updated.
    """
    label = _build_delivery_label(delivery_df, name)
    inserted_df = insert_missing(
        warehouse.behavior, delivery_df, BEHAVIOR_COLUMNS, label
    )
    if warehouse.behavior.version(label) > get_last_counted_version(warehouse):
        warehouse.user_behavior_count.append(count_user_behaviors(inserted_df), label)
    return inserted_df


def read_behavior_parts(warehouse: Warehouse) -> list[DataFrame]:
    """Read the current snapshot of the behavior table as one DataFrame per write."""
    return [df for _, df in warehouse.behavior.writes()] or [warehouse.behavior.read(0)]


def build_merge_report(
    before: DataFrame | Sequence[DataFrame],
    delivery_df: DataFrame,
    after: DataFrame | Sequence[DataFrame],
) -> DataFrame:
    """Report daily row counts before and after a merge, and how many delivered rows already existed or were added.

    ``delivery_df`` must be deduplicated. Any row the merge did not add already existed, so no row comparison is
    needed. If the snapshots come from ``read_behavior_parts``, a part present in both is scanned only once.
    """
    old_parts, new_parts = (
        [snapshot] if isinstance(snapshot, DataFrame) else snapshot
        for snapshot in (before, after)
    )

    def has_matching_plan(part: DataFrame, parts: Sequence[DataFrame]) -> bool:
        return any(map(part.sameSemantics, parts))

    flagged_df = delivery_df.select(
        "day", F.lit(False).alias("was_stored"), F.lit(False).alias("is_stored")
    )
    for part in [
        *old_parts,
        *(part for part in new_parts if not has_matching_plan(part, old_parts)),
    ]:
        flagged_df = flagged_df.union(
            part.select(
                "day",
                F.lit(has_matching_plan(part, old_parts)),
                F.lit(has_matching_plan(part, new_parts)),
            )
        )

    day, was_stored, is_stored = map(F.col, flagged_df.columns)
    added_count = F.col("rows_after") - F.col("rows_before")
    existing_count = F.greatest(F.col("rows_delivered") - added_count, F.lit(0))
    return (
        flagged_df.groupBy(day)
        .agg(
            F.count(F.when(was_stored, day)).alias("rows_before"),
            F.count(F.when(~was_stored & ~is_stored, day)).alias("rows_delivered"),
            F.count_if(is_stored).alias("rows_after"),
        )
        .filter(F.col("rows_after") > 0)
        .select(
            day,
            "rows_before",
            existing_count.alias("rows_known"),
            added_count.alias("rows_added"),
            "rows_after",
        )
    )


def diff_user_counts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the user counters after a delivery, each marked ``inserted``, ``updated`` or ``unchanged``."""
    old_total = F.col("earlier")
    outcome = (
        F.when(old_total.isNull(), "inserted")
        .when(counter_total() > old_total, "updated")
        .otherwise("unchanged")
    )
    old_totals_df = before.select("user_id", counter_total().alias("earlier"))
    return after.join(old_totals_df, "user_id", "left").select(
        *after.columns, outcome.alias("outcome")
    )


def upsert_names(warehouse: Warehouse, new_names: DataFrame) -> DataFrame:
    """Upsert names into the category lookup table and return it with each category's previous name and outcome.

    A running streaming job picks up the new names in its next micro-batch.
    """
    merged_df = merge_category_names(warehouse.category_id_desc.read(), new_names)
    stored_df = warehouse.category_id_desc.replace(merged_df)
    return stored_df.join(merged_df.drop("category_desc"), "category_id")
