"""Traffic and loyalty metrics: page views, unique visitors, repeat buyers and retention."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.analytics.categories import with_category_name
from shoptrail.domain import BEHAVIORS, EXPORT_DAYS, DayRange
from shoptrail.functions.counters import is_type, total, sum_columns, type_counts
from shoptrail.functions.times import utc_hour


def count_views_and_visitors(behaviors: DataFrame, *keys: str) -> DataFrame:
    """Count page views and exact unique visitors, per key or overall. ``pv`` is null for empty input."""
    return behaviors.groupBy(*keys).agg(
        F.sum(is_type("pv").cast("long")).alias("pv"),
        F.count_distinct("user_id").alias("uv"),
    )


def compute_hourly_profile(behaviors: DataFrame) -> DataFrame:
    """Compute behavior counts, exact unique visitors and purchases per view by UTC hour and weekend flag."""
    return (
        behaviors.groupBy(
            (F.weekday("day") >= 5).alias("weekend"), utc_hour().alias("hour_of_day")
        )
        .agg(*type_counts(), F.count_distinct("user_id").alias("uv"))
        .withColumn("buys_per_view", F.try_divide("buy", "pv"))
    )


def compute_view_deviations(
    behaviors: DataFrame, category_names: DataFrame, days: DayRange = EXPORT_DAYS
) -> DataFrame:
    """Compare each category description's daily views with those expected from its share of views on other days.

    ``swing`` is the z-score under a Poisson model. Days with zero views are included, since they can
    indicate broken tracking.
    """

    def sum_views_by(*keys: str) -> Column:
        # With one row per description and day, these windows are bounded by the category table and date range.
        return F.sum("views").over(Window.partitionBy(*keys))

    daily_views = (
        with_category_name(behaviors.filter(is_type("pv")), category_names)
        .groupBy("category_desc", "day")
        .count()
    )
    date_spine = F.explode(F.sequence(F.lit(days.first), F.lit(days.last)))
    views = F.col("views")
    expected_views = F.col("expected_views")
    baseline_share = F.try_divide(
        sum_views_by("category_desc") - views, sum_views_by() - sum_views_by("day")
    )
    return (
        daily_views.withColumn("shown_day", date_spine)
        .withColumn("views", F.when(F.col("day") == F.col("shown_day"), F.col("count")))
        .groupBy("category_desc", F.col("shown_day").alias("day"))
        .agg(*sum_columns("views"))
        .withColumn("expected_views", baseline_share * sum_views_by("day"))
        .withColumn(
            "swing", F.try_divide(views - expected_views, F.sqrt(expected_views))
        )
    )


def compute_repurchase_rate(behaviors: DataFrame, *keys: str) -> DataFrame:
    """Compute the buyer count, repeat buyer count and repurchase rate, per key or overall."""
    return (
        behaviors.filter(is_type("buy"))
        .groupBy(*keys, "user_id")
        .count()
        .groupBy(*keys)
        .agg(
            F.count("*").alias("buyers"),
            F.count_if(F.col("count") > 1).alias("repeat_buyers"),
        )
        .withColumn("repurchase_rate", F.try_divide("repeat_buyers", "buyers"))
    )


def build_category_day_cube(
    behaviors: DataFrame, category_names: DataFrame
) -> DataFrame:
    """Build a cube of behavior counts and exact unique visitors over category description and day.

    The cube expands its input fourfold, so the input is pre-aggregated by description, day and user.
    """
    grains = F.array(*map(F.lit, ["category_day", "category", "day", "total"]))
    return (
        with_category_name(behaviors, category_names)
        .groupBy("category_desc", "day", "user_id")
        .agg(*type_counts())
        .cube("category_desc", "day")
        .agg(
            grains[F.grouping_id().cast("int")].alias("grain"),
            *sum_columns(*BEHAVIORS),
            F.count_distinct("user_id").alias("uv"),
        )
        .select("grain", "category_desc", "day", *BEHAVIORS, "uv")
    )


def compute_retention(
    behaviors: DataFrame, last_day: date = EXPORT_DAYS.last
) -> DataFrame:
    """Compute daily retention for cohorts defined by each user's first active day. Ignores duplicates."""
    # Both windows have at most one row per calendar day and partition key.
    cohort_day = F.min("day").over(Window.partitionBy("user_id"))
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_day"))
    cohort_activity = (
        behaviors.select("user_id", "day")
        .distinct()
        .withColumn("cohort_day", cohort_day)
        .groupBy("cohort_day", "day")
        .count()
    )
    # Explode each cohort's first day into a date spine so that days with no returning users still get a row.
    spine_end = F.greatest("day", F.when(F.col("day") == F.col("cohort_day"), last_day))
    return (
        cohort_activity.withColumn("shown_day", F.explode(F.sequence("day", spine_end)))
        .groupBy(
            "cohort_day", F.datediff("shown_day", "cohort_day").alias("days_later")
        )
        .agg(
            total(F.when(F.col("shown_day") == F.col("day"), F.col("count"))).alias(
                "active_users"
            )
        )
        .select(
            "cohort_day", "days_later", cohort_size.alias("cohort_size"), "active_users"
        )
        .withColumn("retention", F.col("active_users") / F.col("cohort_size"))
    )


def count_weekly_active_users(behaviors: DataFrame) -> DataFrame:
    """Compute exact daily active users and rolling seven-day active users and buyers. Ignores duplicates.

    An active day keeps a user in the weekly count for seven days or until the user's next active day.
    These intervals never overlap, so plain counts replace distinct counts over seven copies of the data.
    """
    # The window input has at most one row per user and calendar day.
    user_window = Window.partitionBy("user_id").orderBy("active_day")
    active_intervals = (
        behaviors.groupBy("user_id", F.col("day").alias("active_day"))
        .agg(F.bool_or(is_type("buy")).alias("bought"))
        .select(
            "active_day",
            F.max(F.when(F.col("bought"), F.col("active_day")))
            .over(user_window)
            .alias("last_buy_day"),
            F.least(
                F.date_add("active_day", 6),
                F.date_sub(F.lead("active_day").over(user_window), 1),
            ).alias("until"),
        )
    )
    return (
        active_intervals.withColumn("day", F.explode(F.sequence("active_day", "until")))
        .groupBy("day")
        .agg(
            F.count_if(F.col("day") == F.col("active_day")).alias("daily_users"),
            F.count("*").alias("weekly_users"),
            F.count_if(F.datediff("day", "last_buy_day") <= 6).alias("weekly_buyers"),
        )
        .filter(F.col("daily_users") > 0)
        .withColumn("stickiness", F.col("daily_users") / F.col("weekly_users"))
    )
