"""Forecast next-day page views per category description and hour."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.analytics.categories import with_category_name
from shoptrail.functions.counters import is_type, total
from shoptrail.functions.times import utc_hour
from shoptrail.sources.scratch import materialize


def hourly_views(behaviors: DataFrame, names: DataFrame) -> DataFrame:
    """Count page views per category description, UTC day and hour of day."""
    views = with_category_name(behaviors.filter(is_type("pv")), names)
    return views.groupBy("category_desc", "day", utc_hour().alias("hour_of_day")).agg(
        F.count("*").alias("views")
    )


def _window_sum(column: Column | str, *keys: str) -> Column:
    """Sum a column over a window partitioned by ``keys``.

    The input is ``hourly_views``, whose size is bounded by the number of categories and days.
    """
    return F.sum(column).over(Window.partitionBy(*keys))


def forecast_views(hourly: DataFrame, target_day: date) -> DataFrame:
    """Forecast all 24 hours of ``target_day`` from earlier ``hourly_views`` rows, alongside the actual views.

    The latest prior day's total is allocated across (description, hour) pairs. A pair's own historical share is
    noisy, while the pooled estimate (description share times hour share) is stable but ignores category-specific
    hourly patterns. Each description is weighted from the pooled estimate toward its own shares to the extent
    that their difference exceeds the day-to-day noise (James-Stein shrinkage).
    """
    hourly = materialize(hourly)
    history = hourly.filter(F.col("day") < target_day)
    day_totals = [
        views
        for _, views in sorted(history.groupBy("day").agg(F.sum("views")).collect())
    ] or [1]
    total_views = float(sum(day_totals))
    num_days = len(day_totals)
    squared_totals = float(sum(views**2 for views in day_totals))

    views = F.col("views").cast("double")
    observed = F.col("own")
    pooled = F.col("pooled")
    moments = (
        history.withColumn("day_total", _window_sum("views", "day"))
        .groupBy("category_desc", "hour_of_day")
        .agg(
            (F.sum(views) / total_views).alias("own"),
            F.sum(views * views).alias("squares"),
            F.sum(views * F.col("day_total")).alias("products"),
        )
    )
    sq_error = (
        F.col("squares")
        - 2 * observed * F.col("products")
        + observed * observed * squared_totals
    )
    noise = _window_sum(sq_error, "category_desc") * F.try_divide(
        F.lit(num_days / total_views**2), F.lit(num_days - 1)
    )
    weight = F.greatest(
        1
        - F.try_divide(
            noise, _window_sum(F.pow(observed - pooled, 2), "category_desc")
        ),
        F.lit(0.0),
    )
    forecast = F.round(day_totals[-1] * (pooled + weight * (observed - pooled)), 6)

    join_keys = ["category_desc", "hour_of_day"]
    actual = (
        hourly.filter(F.col("day") == target_day)
        .groupBy(*join_keys)
        .agg(total("views").alias("actual_views"))
    )
    return (
        history.select("category_desc")
        .distinct()
        .withColumn("hour_of_day", F.explode(F.sequence(F.lit(0), F.lit(23))))
        .join(moments, join_keys, "left")
        .join(actual, join_keys, "left")
        .fillna(0)
        .withColumn(
            "pooled",
            _window_sum(observed, "hour_of_day")
            * _window_sum(observed, "category_desc"),
        )
        .select(*join_keys, "actual_views", forecast.alias("forecast_views"))
    )
