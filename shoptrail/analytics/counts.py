"""View, favorite, cart and buy counts per user, category and item, and the rankings built on them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.analytics.categories import join_listings, with_category_name
from shoptrail.domain import BEHAVIOR_COLUMNS, BEHAVIORS
from shoptrail.functions.counters import (
    counter_total,
    is_type,
    total,
    sum_columns,
    type_counts,
)
from shoptrail.functions.text import all_non_empty
from shoptrail.operators.joins import join_lookup
from shoptrail.operators.ranking import top_n


def count_user_behaviors(behaviors: DataFrame, *group_cols: Column) -> DataFrame:
    """Count the four behavior types by user and any ``group_cols``. Users with only unknown types get zeros."""
    return behaviors.groupBy("user_id", *group_cols).agg(*type_counts())


def preaggregate_user_behaviors(behaviors: DataFrame) -> DataFrame:
    """Pre-aggregate behaviors into a much smaller input for user counts and buyer scores.

    Each purchase keeps its five fields. A user's other behaviors collapse into one row in which all fields but
    ``user_id`` are null. Every row has the four behavior counts.
    """
    detail_cols = (name for name in BEHAVIOR_COLUMNS if name != "user_id")
    return count_user_behaviors(
        behaviors,
        *(F.when(is_type("buy"), F.col(name)).alias(name) for name in detail_cols),
    )


def sum_user_preaggregates(preaggregates: DataFrame) -> DataFrame:
    """Roll up ``preaggregate_user_behaviors`` output into the same result as ``count_user_behaviors``."""
    return preaggregates.groupBy("user_id").agg(*sum_columns(*BEHAVIORS))


def count_category_behaviors(behaviors: DataFrame, categories: DataFrame) -> DataFrame:
    """Count the four behavior types per non-empty category description, once per listing of each code.

    Aggregates by code first, so only one row per code is joined to the category table.
    """
    counts_by_code = behaviors.groupBy("category_id").agg(*type_counts())
    return (
        join_listings(counts_by_code, categories.filter(all_non_empty("name")))
        .groupBy("category_desc")
        .agg(*sum_columns(*BEHAVIORS))
    )


def count_excluding_accounts(
    behaviors: DataFrame, categories: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Compute ``count_category_behaviors`` without ``accounts``, plus the total excluded across all four types.

    ``accounts`` must have one row per ``user_id``.
    """
    is_included = F.col("left_out").isNull()
    excluded_count = F.col("excluded")
    counts_by_code = (
        join_lookup(
            behaviors,
            accounts.select("user_id", F.lit(True).alias("left_out")),
            ["user_id"],
            "left",
        )
        .groupBy("category_id")
        .agg(
            *(
                F.count_if(is_included & is_type(behavior)).alias(behavior)
                for behavior in BEHAVIORS
            ),
            F.count_if(~is_included & is_type(*BEHAVIORS)).alias("excluded"),
        )
    )
    return (
        join_listings(counts_by_code, categories.filter(all_non_empty("name")))
        .groupBy("category_desc")
        .agg(*sum_columns(*BEHAVIORS, "excluded"))
        .withColumn(
            "excluded_share",
            F.try_divide(excluded_count, excluded_count + counter_total()),
        )
    )


def restated_counts(behaviors: DataFrame, merged_lookup: DataFrame) -> DataFrame:
    """Recompute category counts under updated names, with the number of rows each description gains and loses.

    ``merged_lookup`` is the output of ``categories.merge_category_names``.
    """
    counts_by_code = behaviors.groupBy("category_id").agg(
        F.count("*").alias("rows"), *type_counts()
    )
    moved_count = F.when(F.col("outcome") != "unchanged", F.col("rows"))
    name_versions = counts_by_code.join(merged_lookup, "category_id").select(
        *BEHAVIORS,
        moved_count.alias("moved"),
        F.explode(
            F.create_map(F.lit(True), "category_desc", F.lit(False), "previous_desc")
        ).alias("is_new", "name"),
    )
    is_new = F.col("is_new")
    return (
        name_versions.filter(F.col("name").isNotNull())
        .groupBy(F.col("name").alias("category_desc"))
        .agg(
            *(
                total(F.when(is_new, F.col(behavior))).alias(behavior)
                for behavior in BEHAVIORS
            ),
            total(F.when(is_new, F.col("moved"))).alias("moved_in"),
            total(F.when(~is_new, F.col("moved"))).alias("moved_out"),
        )
    )


def top_buyers(user_counts: DataFrame, limit: int = 10) -> DataFrame:
    """Return the ``count_user_behaviors`` rows with the most purchases, breaking ties by smallest user id."""
    return top_n(user_counts, [F.desc("buy"), "user_id"], limit)


def rank_categories_by_purchases(category_counts: DataFrame) -> DataFrame:
    """Rank ``count_category_behaviors`` rows by purchases, adding purchase share and purchases per view."""
    # An unpartitioned window is safe here: with one row per description, it is bounded by the category table's size.
    rank_window = Window.orderBy(F.desc("buy"), "category_desc")
    total_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return category_counts.select(
        "category_desc",
        F.row_number().over(rank_window).alias("place"),
        "pv",
        "buy",
        F.try_divide("buy", F.sum("buy").over(total_window)).alias("buy_share"),
        F.try_divide("buy", "pv").alias("buys_per_view"),
    )


def get_best_sellers(
    behaviors: DataFrame, category_lookup: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the top-selling items per category description, breaking ties by most views, then smallest item id."""
    # The buyer is null for views, so they aggregate map-side and only purchases are shuffled per user.
    buyer_id = F.when(is_type("buy"), F.col("user_id"))
    sales = (
        with_category_name(behaviors.filter(is_type("pv", "buy")), category_lookup)
        .groupBy("category_desc", "item_id")
        .agg(
            F.count_if(is_type("buy")).alias("buy"),
            F.count_if(is_type("pv")).alias("pv"),
            F.count_distinct(buyer_id).alias("buyers"),
        )
    )
    return top_n(
        sales.filter(F.col("buy") > 0),
        [F.desc("buy"), F.desc("pv"), "item_id"],
        limit,
        ["category_desc"],
    )
