"""Machine learning queries. Each model is trained with part of the data held out for evaluation."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.analytics.counts import count_user_behaviors
from shoptrail.domain import EXPORT_DAYS, DayRange
from shoptrail.functions.times import is_within_days
from shoptrail.models import category_names, forecast, propensity, recommender, segments
from shoptrail.plans.dataset import Dataset


def shopper_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into five segments by their view, favorite, cart and buy counts."""
    return segments.segment_users(count_user_behaviors(Dataset(spark, data_dir).clean))


def purchase_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each known user's purchase probability on the export's last day, alongside the actual outcome."""
    return propensity.buy_probability(Dataset(spark, data_dir).clean, EXPORT_DAYS.last)


def recommend_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten new items per user, training on all but the export's last two days."""
    training_days = DayRange(EXPORT_DAYS.first, EXPORT_DAYS.last - timedelta(days=2))
    return recommender.recommend(
        Dataset(spark, data_dir).valid.filter(is_within_days(training_days))
    )


def infer_category_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest descriptions for unnamed category ids.

    The names of codes ending in 7 are held out from the model and returned as ``listed_name``, so they can
    be used to estimate the accuracy of the other suggestions.
    """
    dataset = Dataset(spark, data_dir)
    is_held_out = F.col("category_id").endswith("7")
    return (
        category_names.suggest_names(dataset.valid, dataset.names.filter(~is_held_out))
        .join(
            dataset.names.withColumnRenamed("category_desc", "listed_name"),
            "category_id",
            "left",
        )
        .select("category_id", "row_count", "listed_name", "suggested_name")
    )


def forecast_hourly_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast hourly page views per category description for the export's last day, alongside actual counts."""
    dataset = Dataset(spark, data_dir)
    return forecast.forecast_views(
        forecast.hourly_views(dataset.clean, dataset.names), EXPORT_DAYS.last
    )
