"""Buyer score jobs outside the batch refresh: rescoring with live purchases and daily snapshot history."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.analytics import rfm
from shoptrail.domain import DayRange
from shoptrail.jobs.batch import store_live_scores
from shoptrail.sources.warehouse import Warehouse


def rescore(
    warehouse: Warehouse, behaviors: DataFrame, categories: DataFrame, days: DayRange
) -> DataFrame:
    """Recompute and overwrite the stored scores, including the purchases archived for ``days``.

    Recency is measured relative to the day after the range. The result includes each buyer's ``previous_score``.
    """
    previous_scores = warehouse.user_score_merge.read().select(
        "user_id", F.col("score").alias("previous_score")
    )
    new_scores = store_live_scores(
        warehouse, behaviors, categories, range(days.first_second, days.last_second + 1)
    )
    return new_scores.join(previous_scores, "user_id", "left")


def backfill_scores(
    warehouse: Warehouse,
    behaviors: DataFrame,
    categories: DataFrame,
    anchor_days: DayRange,
) -> None:
    """Write a score snapshot for each anchor day, superseding earlier snapshots for those days only."""
    history = warehouse.score_history
    label = f"{anchor_days.first}_{anchor_days.last}_{len(history.writes())}"
    history.append(rfm.compute_daily_scores(behaviors, categories, anchor_days), label)


def score_history(warehouse: Warehouse) -> DataFrame:
    """Return the stored snapshots, taking each anchor day from the latest backfill that covered it."""
    snapshots = warehouse.score_history.read().limit(0)
    seen_days: set[date] = set()
    for label, backfill_df in warehouse.score_history.writes():
        backfill_range = DayRange(*map(date.fromisoformat, label.split("_")[:2]))
        days = sorted(set(backfill_range) - seen_days)
        if days:
            snapshots = snapshots.unionByName(
                backfill_df.filter(F.col("anchor_day").isin(days))
            )
            seen_days.update(days)
    return snapshots
