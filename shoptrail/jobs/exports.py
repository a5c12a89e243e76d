"""Export tables to the session catalog so that SQL clients can query them by name."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shoptrail.analytics import counts, rfm
from shoptrail.analytics.categories import join_listings
from shoptrail.analytics.cleaning import (
    deduplicate_behaviors_by_day,
    filter_valid_behaviors,
)
from shoptrail.domain import EXPORT_DAYS, DayRange
from shoptrail.session import run_concurrently
from shoptrail.sources.warehouse import Warehouse

SERVING_TABLES = (
    "category_behavior_sum",
    "category_id_desc",
    "user_behavior_count",
    "user_score_merge",
    "user_behavior_count_score",
)


class Database:
    """A catalog database whose tables are stored as ORC files under ``folder``."""

    def __init__(
        self, spark: SparkSession, name: str, folder: str, buckets: int | None = None
    ) -> None:
        self.spark = spark
        self.name = name
        self.folder = folder
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        spark.sql(
            "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name) LOCATION :folder",
            {"name": name, "folder": folder},
        )

    def read(self, table: str) -> DataFrame:
        """Read a table from this database by name."""
        return self.spark.table(f"{self.name}.{table}")

    def save(
        self,
        table: str,
        df: DataFrame,
        key: Sequence[str] = (),
        partition_by: Sequence[str] = (),
    ) -> None:
        """Save a DataFrame as a table, replacing any existing table with that name.

        If ``key`` is given, the table is bucketed by it, with the bucket count defaulting to the number of shuffle
        partitions. A key lookup then reads a single file, and tables with the same key join without a shuffle.
        Each save writes to a new directory, so queries still reading the previous version are unaffected.
        """
        writer = df.write
        if key:
            writer = (
                df.repartition(self.buckets, *key)
                .write.bucketBy(self.buckets, list(key))
                .sortBy(list(key))
            )
        table_path = f"{self.folder}/{table}/{uuid.uuid4().hex}"
        writer.saveAsTable(
            f"{self.name}.{table}",
            "orc",
            "overwrite",
            list(partition_by),
            path=table_path,
        )


def export_tables(
    warehouse: Warehouse,
    database: str,
    table_names: Iterable[str] = SERVING_TABLES,
    buckets: int | None = None,
) -> None:
    """Copy warehouse tables into a catalog database."""
    target = Database(warehouse.spark, database, f"{warehouse.root}/exports", buckets)
    for name in table_names:
        table = warehouse.table(name)
        target.save(name, table.read(), table.key, table.partition_by)


def score_in_catalog(
    database: Database,
    raw_df: DataFrame,
    categories: DataFrame,
    days: DayRange = EXPORT_DAYS,
    anchor: date | None = None,
) -> None:
    """Build the five tables from raw behaviors to user scores, reading each upstream table from the catalog.

    Recency is measured relative to ``anchor``, which defaults to the day after the range.
    """
    read = database.read
    save = database.save
    user_key = ["user_id"]

    def score_buyers() -> None:
        save(
            "category_behavior",
            join_listings(read("behavior"), categories),
            partition_by=["day"],
        )
        save(
            "user_score_merge",
            rfm.score_buyers_from_joined(
                read("category_behavior"), anchor or days.day_after
            ),
            user_key,
        )

    save(
        "behavior",
        deduplicate_behaviors_by_day(filter_valid_behaviors(raw_df, days), days),
        partition_by=["day"],
    )
    user_counts = counts.count_user_behaviors(read("behavior"))
    run_concurrently(
        database.spark,
        score_buyers,
        lambda: save("user_behavior_count", user_counts, user_key),
    )
    serving_df = rfm.join_counts_with_scores(
        read("user_behavior_count"), read("user_score_merge")
    )
    save("user_behavior_count_score", serving_df, user_key)
