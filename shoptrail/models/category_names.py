"""Infer descriptions for unnamed category ids from what the same users browse on the same day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.analytics.categories import with_category_name
from shoptrail.analytics.cleaning import deduplicate_behaviors
from shoptrail.operators.joins import join_lookup
from shoptrail.operators.ranking import top_n
from shoptrail.sources.scratch import materialize

_USER_DAY_KEYS = ["user_id", "day"]


def suggest_names(behaviors: DataFrame, names: DataFrame) -> DataFrame:
    """Return each category id missing from ``names`` with its deduplicated row count and a ``suggested_name``.

    Every user-day that includes the id contributes one vote, split across the descriptions browsed that day, so
    highly active accounts do not dominate. The suggestion is the description with the highest z-score, comparing
    its votes with those expected from its overall popularity. An id without votes falls back to the description
    shared by the most category ids.
    """
    # Each window partition below has at most one row per description, so the category list bounds its size.
    unnamed = deduplicate_behaviors(with_category_name(behaviors, names, "left_anti"))
    user_day_votes = materialize(
        with_category_name(behaviors, names)
        .groupBy(*_USER_DAY_KEYS, "category_desc")
        .agg(F.count_distinct("category_id").alias("codes"))
        .withColumn(
            "vote",
            F.col("codes")
            / (F.sum("codes").over(Window.partitionBy(*_USER_DAY_KEYS)) + 2),
        )
    )
    popularity = user_day_votes.groupBy("category_desc").agg(
        F.sum("vote").alias("all_votes")
    )
    popularity = popularity.withColumn(
        "share", F.col("all_votes") / F.sum("all_votes").over(Window.partitionBy())
    )

    expected = F.col("share") * F.sum("votes").over(Window.partitionBy("category_id"))
    candidates = (
        join_lookup(
            unnamed.select(*_USER_DAY_KEYS, "category_id").distinct(),
            user_day_votes,
            _USER_DAY_KEYS,
        )
        .groupBy("category_id", "category_desc")
        .agg(F.sum("vote").alias("votes"))
        .transform(join_lookup, popularity, ["category_desc"])
        .withColumn(
            "surprise", F.round((F.col("votes") - expected) / F.sqrt(expected + 1), 9)
        )
    )
    top_candidates = top_n(
        candidates, [F.desc("surprise"), "category_desc"], 1, ["category_id"]
    )
    fallback_name = names.agg(F.mode("category_desc", deterministic=True)).scalar()
    return (
        unnamed.groupBy("category_id")
        .agg(F.count("*").alias("row_count"))
        .join(top_candidates, "category_id", "left")
        .select(
            "category_id",
            "row_count",
            F.coalesce("category_desc", fallback_name).alias("suggested_name"),
        )
    )
