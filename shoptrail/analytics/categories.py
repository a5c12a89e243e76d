"""Joins and lookups on the category table, which jobs use in two ways.

The batch join uses *listings*, the raw table rows: a behavior counts once per row with its code, so a
code listed twice counts double. Jobs that need a unique match, such as the streaming job, use a
*lookup* with exactly one description per code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.text import all_non_empty
from shoptrail.operators.joins import join_lookup


def _rename_category_columns(categories: DataFrame) -> DataFrame:
    return categories.withColumnsRenamed(
        {"code": "category_id", "name": "category_desc"}
    )


def join_listings(df: DataFrame, categories: DataFrame) -> DataFrame:
    """Join each row to every listing of its ``category_id``, adding the listed name as ``category_desc``."""
    return join_lookup(df, _rename_category_columns(categories), ["category_id"])


def with_listing_count(df: DataFrame, categories: DataFrame) -> DataFrame:
    """Add ``listings``, the number of matches each row would have in ``join_listings`` (0 for an unlisted id)."""
    listing_counts = (
        _rename_category_columns(categories)
        .groupBy("category_id")
        .agg(F.count("*").alias("listings"))
    )
    return join_lookup(df, listing_counts, ["category_id"], "left").fillna(
        {"listings": 0}
    )


def join_named_listings(df: DataFrame, categories: DataFrame) -> DataFrame:
    """Join listings with non-empty names, collapsing duplicate listings into one row weighted by ``listings``."""
    named_listings = _rename_category_columns(categories.filter(all_non_empty("name")))
    listing_counts = named_listings.groupBy("category_id", "category_desc").agg(
        F.count("*").alias("listings")
    )
    return join_lookup(df, listing_counts, ["category_id"])


def build_category_lookup(categories: DataFrame) -> DataFrame:
    """Build the ``category_id, category_desc`` lookup, keeping each code's smallest name in byte order."""
    return _rename_category_columns(
        categories.filter(all_non_empty("code", "name"))
        .groupBy("code")
        .agg(F.min("name").alias("name"))
    )


def get_latest_names(numbered_lines: DataFrame) -> DataFrame:
    """Build a lookup from the lines of a category file, keeping each code's name with the highest ``line_no``."""
    valid_lines = numbered_lines.filter(all_non_empty("code", "name"))
    return _rename_category_columns(
        valid_lines.groupBy("code").agg(F.max_by("name", "line_no").alias("name"))
    )


def with_category_name(
    df: DataFrame, category_lookup: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add ``category_desc`` from a lookup. Unmatched rows are dropped, or get null with ``how="left"``."""
    return join_lookup(df, category_lookup, ["category_id"], how)


def merge_category_names(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into an existing lookup, recording each code's ``previous_desc`` and ``outcome``."""
    previous = F.col("previous_desc")
    current = F.coalesce("category_desc", previous)
    outcome = (
        F.when(previous.isNull(), "inserted")
        .when(current != previous, "updated")
        .otherwise("unchanged")
    )
    return (
        existing.withColumnRenamed("category_desc", "previous_desc")
        .join(updates, "category_id", "full")
        .select(
            "category_id",
            current.alias("category_desc"),
            previous,
            outcome.alias("outcome"),
        )
    )
