"""Data quality checks for rows dropped by cleaning and rows dropped or duplicated by the category join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.analytics.categories import with_listing_count
from shoptrail.analytics.cleaning import deduplicate_behaviors, is_complete
from shoptrail.domain import BEHAVIOR_COLUMNS, BEHAVIORS, EXPORT_DAYS, DayRange
from shoptrail.functions.counters import is_type, total
from shoptrail.functions.text import all_non_empty
from shoptrail.functions.times import is_within_days
from shoptrail.operators.joins import join_lookup


def count_rows_per_day(behaviors: DataFrame, days: DayRange) -> DataFrame:
    """Count rows per UTC day and flag the days within ``days`` as ``in_range``."""
    daily_counts = behaviors.groupBy("day").agg(F.count("*").alias("row_count"))
    return daily_counts.withColumn(
        "in_range", F.col("day").between(days.first, days.last)
    )


def days_found(raw_behaviors: DataFrame, days: DayRange = EXPORT_DAYS) -> DataFrame:
    """Count distinct complete rows per UTC day before date filtering. Out-of-range days indicate clock errors."""
    return count_rows_per_day(
        deduplicate_behaviors(raw_behaviors.filter(is_complete())), days
    )


def types_found(behaviors: DataFrame) -> DataFrame:
    """Count rows per raw behavior type and flag whether it is one of the four known types."""
    counts_by_type = behaviors.groupBy("behavior_type").agg(
        F.count("*").alias("row_count")
    )
    return counts_by_type.withColumn("is_known", is_type(*BEHAVIORS))


def build_row_loss_report(
    raw_behaviors: DataFrame, categories: DataFrame, days: DayRange = EXPORT_DAYS
) -> DataFrame:
    """Build a one-row reconciliation of row counts across all batch stages in a single scan."""
    occurrences = F.col("count")
    is_complete_row = is_complete()
    counts_by_category = (
        raw_behaviors.groupBy(*BEHAVIOR_COLUMNS)
        .count()
        .groupBy("category_id")
        .agg(
            F.sum(occurrences).alias("raw_rows"),
            F.sum(F.when(~is_complete_row, occurrences)).alias("incomplete_rows"),
            F.sum(F.when(is_complete_row, occurrences - 1)).alias("repeated_rows"),
            F.count_if(is_complete_row & ~is_within_days(days)).alias(
                "out_of_range_rows"
            ),
            F.count_if(is_complete_row & is_within_days(days)).alias("clean_rows"),
        )
    )
    return with_listing_count(counts_by_category, categories).agg(
        *(total(stage).alias(stage) for stage in counts_by_category.columns[1:]),
        total(F.when(F.col("listings") == 0, F.col("clean_rows"))).alias(
            "unmatched_rows"
        ),
        total(F.col("listings") * F.col("clean_rows")).alias("joined_rows"),
    )


def find_duplicate_codes(behaviors: DataFrame, categories: DataFrame) -> DataFrame:
    """Find duplicate category codes and the ``extra_rows`` each adds to the join. Ignores duplicate behaviors."""
    duplicate_codes = (
        categories.filter(all_non_empty("code"))
        .groupBy(F.col("code").alias("category_id"))
        .agg(
            F.count("*").alias("listings"),
            F.count_distinct(F.when(all_non_empty("name"), F.col("name"))).alias(
                "name_count"
            ),
        )
        .filter(F.col("listings") > 1)
    )
    affected_rows = deduplicate_behaviors(
        join_lookup(behaviors, duplicate_codes, ["category_id"], "left_semi")
    )
    return duplicate_codes.join(
        affected_rows.groupBy("category_id").count(), "category_id", "left"
    ).select(
        F.col("category_id").alias("code"),
        "listings",
        "name_count",
        ((F.col("listings") - 1) * F.coalesce("count", F.lit(0))).alias("extra_rows"),
    )


def find_unmatched_category_ids(
    behaviors: DataFrame, categories: DataFrame
) -> DataFrame:
    """Find ids missing from ``categories`` and count the rows, users and buys the join drops. Ignores duplicates."""
    known_ids = categories.select(F.col("code").alias("category_id")).distinct()
    return (
        deduplicate_behaviors(
            join_lookup(behaviors, known_ids, ["category_id"], "left_anti")
        )
        .groupBy("category_id")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("user_id").alias("user_count"),
            F.count_if(is_type("buy")).alias("buy"),
        )
    )


def find_multi_category_items(behaviors: DataFrame) -> DataFrame:
    """Find items with multiple category ids and count their rows outside the main category as ``stray_rows``.

    The main category is the most frequent one, with ties broken by the smallest id.
    """
    main_category_id = F.min(F.struct(-F.col("count"), "category_id"))["category_id"]
    return (
        behaviors.groupBy("item_id", "category_id")
        .count()
        .groupBy("item_id")
        .agg(
            F.count("*").alias("category_count"),
            main_category_id.alias("main_category_id"),
            F.sum("count").alias("row_count"),
            (F.sum("count") - F.max("count")).alias("stray_rows"),
        )
        .filter(F.col("category_count") > 1)
    )


def find_frequency_mismatches(behaviors: DataFrame, categories: DataFrame) -> DataFrame:
    """Find buyers whose purchases the category join drops or duplicates. Frequency is ``f = buy - lost + extra``."""
    listings = F.col("listings")
    return (
        with_listing_count(behaviors.filter(is_type("buy")), categories)
        .groupBy("user_id")
        .agg(
            F.count("*").alias("buy"),
            F.sum(listings).alias("f"),
            F.count_if(listings == 0).alias("lost"),
            total(F.when(listings > 1, listings - 1)).alias("extra"),
        )
        .filter((F.col("lost") > 0) | (F.col("extra") > 0))
        .withColumn("has_score", F.col("f") > 0)
    )
