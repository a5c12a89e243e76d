"""Approximate distinct user counts and heavy hitters, using fixed-size sketches to avoid shuffling raw rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.analytics.categories import with_category_name
from shoptrail.analytics.messages import is_valid_record
from shoptrail.domain import ID_COLUMNS
from shoptrail.functions.counters import any_flag, is_type
from shoptrail.functions.text import all_non_empty
from shoptrail.functions.times import utc_day
from shoptrail.operators.joins import join_lookup

# 2^16 HyperLogLog registers: at most 64 KB per sketch, with a standard error of 0.4%.
_REGISTER_BITS = 16


def build_daily_sketches(behaviors: DataFrame, records: DataFrame) -> DataFrame:
    """Compute exact page views and a mergeable HLL sketch of users per day and source (batch or live)."""
    batch_events = behaviors.select(
        "day", F.lit("batch").alias("source"), "user_id", is_type("pv").alias("is_view")
    )
    live_events = records.filter(is_valid_record() & any_flag()).select(
        utc_day("sent_second").alias("day"), F.lit("live"), "user_id", "pv_val"
    )
    return (
        batch_events.union(live_events)
        .groupBy("day", "source")
        .agg(
            F.count_if("is_view").alias("pv"),
            F.hll_sketch_agg("user_id", _REGISTER_BITS).alias("users"),
        )
    )


def estimate_visitors(sketches: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct users using only the output of ``build_daily_sketches``."""
    daily_totals = sketches.groupBy("day").agg(
        F.sum("pv").alias("pv"), F.hll_union_agg("users").alias("users")
    )
    # The unpartitioned window is safe because there is only one row per calendar day.
    cumulative_sketch = F.hll_union_agg("users").over(Window.orderBy("day"))
    return daily_totals.select(
        "day",
        "pv",
        F.hll_sketch_estimate("users").alias("uv_estimate"),
        F.hll_sketch_estimate(cumulative_sketch).alias("uv_to_date_estimate"),
    )


def estimate_audience_overlap(
    behaviors: DataFrame, category_names: DataFrame
) -> DataFrame:
    """Estimate audience sizes and shared users for each pair of category descriptions. Ignores duplicates.

    Avoids a user-level self-join by building one sketch per description and applying inclusion-exclusion.
    After that aggregation, data size is bounded by the category table or the result.
    """
    category_window = Window.orderBy("category_desc")
    audiences = (
        with_category_name(behaviors, category_names)
        .groupBy("category_desc")
        .agg(F.hll_sketch_agg("user_id", _REGISTER_BITS).alias("sketch"))
        .select(
            "category_desc",
            "sketch",
            F.hll_sketch_estimate("sketch"),
            F.row_number().over(category_window),
        )
    )
    audiences_a = audiences.toDF("category_a", "sketch_a", "users_a", "number")
    audiences_b = audiences.toDF(
        "category_b", "sketch_b", "users_b", "own_number"
    ).filter(F.col("own_number") > 1)
    pairs = (
        audiences_b.repartition(
            behaviors.sparkSession.sparkContext.defaultParallelism, "own_number"
        )
        .withColumn("number", F.explode(F.sequence(F.lit(1), F.col("own_number") - 1)))
        .join(audiences_a, "number")
    )

    overlap = (
        F.col("users_a")
        + F.col("users_b")
        - F.hll_sketch_estimate(F.hll_union("sketch_a", "sketch_b"))
    )
    clamped_overlap = F.greatest(F.lit(0), F.least(overlap, "users_a", "users_b"))
    return pairs.select(
        "category_a",
        "category_b",
        "users_a",
        "users_b",
        clamped_overlap.alias("shared_users"),
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str] = ID_COLUMNS, inverse_support: int = 200
) -> DataFrame:
    """Find and count the values that make up at least ``1 / inverse_support`` of a column's non-empty rows.

    The first pass keeps a few hundred counters per column, which are guaranteed to retain every such value
    (Karp, Shenker and Papadimitriou, 2003). The second pass counts these candidates exactly and groups all
    other values into one bucket, which avoids shuffling billions of distinct ids.
    """
    values = df.select(
        *(F.when(all_non_empty(name), F.col(name)).alias(name) for name in columns)
    )

    def unpivot_columns(wide_df: DataFrame) -> DataFrame:
        return wide_df.unpivot([], list(columns), "field_name", "field_value")

    frequent_items = values.freqItems(
        list(columns), support=1 / (inverse_support + 2)
    ).toDF(*columns)
    candidates = unpivot_columns(frequent_items).select(
        "field_name", F.explode("field_value").alias("field_value")
    )
    candidate_lookup = candidates.withColumn("candidate", F.col("field_value"))
    counts = (
        join_lookup(
            unpivot_columns(values).dropna(),
            candidate_lookup,
            candidates.columns,
            "left",
        )
        .groupBy("field_name", F.col("candidate").alias("field_value"))
        .agg(F.count("*").alias("row_estimate"))
        .withColumn(
            "field_rows", F.sum("row_estimate").over(Window.partitionBy("field_name"))
        )
    )
    return (
        counts.dropna()
        .filter(F.col("row_estimate") * inverse_support >= F.col("field_rows"))
        .drop("field_rows")
    )
