"""End-to-end pipeline: batch refresh from files, streaming counts of form submissions, and search lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.analytics.messages import encode_forms
from shoptrail.domain import EXPORT_DAYS, DayRange
from shoptrail.jobs import batch, serving
from shoptrail.sources.scratch import materialize
from shoptrail.sources.topics import Topic
from shoptrail.sources.warehouse import Warehouse
from shoptrail.streaming.counters import count_both
from shoptrail.streaming.runner import start_live_job


def run_end_to_end(
    warehouse: Warehouse,
    behavior_csv: str,
    category_csv: str,
    topic: Topic,
    forms: DataFrame,
    requests: DataFrame,
    days: DayRange = EXPORT_DAYS,
) -> DataFrame:
    """Refresh the batch tables, publish and count the forms, and return the search results as display text.

    The streaming job initially starts at the topic's latest offset, so earlier messages are not counted. Forms
    already in the topic are not republished, so the whole call is safe to rerun after an interruption.
    """

    def count_messages() -> None:
        start_live_job(
            warehouse, topic, [count_both], start="latest", interval=None
        ).awaitTermination()

    batch.run_full_refresh(warehouse, behavior_csv, category_csv, days)
    count_messages()
    topic.publish(
        materialize(
            encode_forms(forms).join(
                topic.published(warehouse.spark), "request_id", "left_anti"
            )
        )
    )
    count_messages()

    category_results, user_results = (
        serving.answer_requests(warehouse, requests, route)
        .withColumnRenamed(key_col, "row_key")
        .withColumn("route", F.lit(route))
        for route, key_col in (("category", "category"), ("user", "user_id"))
    )
    results = user_results.unionByName(
        category_results, allowMissingColumns=True
    ).fillna("")
    return results.select("request_id", "route", *results.columns[1:-1])
