"""Item recommendations based on a user's category affinity and item popularity within each category.

Items are ranked by popularity within groups (the ``shelf`` column). Each item belongs to its most frequent category
and to a global group that fills out short lists. An item's score in a group is the user's ``interest`` in the group
times the item's popularity score (``appeal``). If a user has seen m items of a group, its top n unseen items are
among the first m + n. The top-N result is therefore exact without scoring any user against the full catalog.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.operators.joins import join_lookup
from shoptrail.operators.ranking import top_n, with_position
from shoptrail.sources.scratch import materialize

# Safe as a sentinel because cleaned rows never have an empty category id.
_GLOBAL_GROUP = ""
_POSITIONS_PER_ROW = 1_000


def _get_interactions(history: DataFrame) -> DataFrame:
    """Return distinct user-item pairs, once for the item's primary category and once for the global group."""
    item_categories = (
        history.groupBy("item_id", "category_id")
        .count()
        .groupBy("item_id")
        .agg(F.max(F.struct("count", "category_id"))["category_id"].alias("home"))
    )
    group = F.explode(F.array("home", F.lit(_GLOBAL_GROUP))).alias("shelf")
    interactions = history.select("user_id", "item_id").distinct()
    return materialize(
        join_lookup(interactions, item_categories, ["item_id"]).select(
            "user_id", "item_id", group
        )
    )


def _rank_items_by_group(interactions: DataFrame) -> DataFrame:
    """Return each item's rank (``position``) and ``appeal`` in its groups, with the group size (``length``)."""
    items = materialize(
        interactions.groupBy("shelf", "item_id").agg(F.count("*").alias("users"))
    )
    group_sizes = items.groupBy("shelf").agg(
        F.sum("users").alias("shelf_users"), F.count("*").alias("length")
    )
    ranked = join_lookup(
        with_position(items, ["shelf"], -F.col("users"), "item_id"),
        group_sizes,
        ["shelf"],
    )
    # Geometric mean of the item's share of its group and its raw user count.
    popularity = F.col("users") / F.sqrt("shelf_users")
    return materialize(
        ranked.select(
            "shelf", "position", "item_id", popularity.alias("appeal"), "length"
        )
    )


def _select_candidate_groups(
    interactions: DataFrame, ranked: DataFrame, count: int
) -> DataFrame:
    """Return the groups that can contribute to each user's top N, with the ``depth`` to search in each.

    A large enough group has ``count`` unseen items that score at least as high as the item at that depth. The
    highest such score is the user's threshold (``bar``), and no item below it can be recommended.
    """
    top_items = ranked.filter(F.col("position") == 1).select(
        "shelf", "length", F.col("appeal").alias("best_appeal")
    )
    items_at_depth = ranked.select("shelf", F.col("position").alias("depth"), "appeal")
    user_groups = materialize(
        interactions.groupBy("user_id", "shelf")
        .count()
        .withColumn(
            "interest",
            F.when(F.col("shelf") == _GLOBAL_GROUP, 1).otherwise(F.col("count")),
        )
        .withColumn("depth", F.col("count") + count)
        .transform(join_lookup, top_items, ["shelf"])
        .transform(join_lookup, items_at_depth, ["shelf", "depth"], "left")
    )
    score_threshold = F.coalesce(F.max(F.col("interest") * F.col("appeal")), F.lit(0.0))
    return (
        join_lookup(
            user_groups,
            user_groups.groupBy("user_id").agg(score_threshold.alias("bar")),
            ["user_id"],
        )
        .filter(F.col("interest") * F.col("best_appeal") >= F.col("bar"))
        .select(
            "user_id",
            "shelf",
            "interest",
            "bar",
            F.least("depth", "length").alias("depth"),
        )
    )


def recommend(history: DataFrame, count: int = 10) -> DataFrame:
    """Return the top ``count`` unseen items for each user, ranked by ``place``."""
    interactions = _get_interactions(history)
    ranked = _rank_items_by_group(interactions)

    # Split long position ranges into chunks and repartition before exploding them to avoid skew.
    start = F.col("start")
    score = F.col("interest") * F.col("appeal")
    candidates = (
        _select_candidate_groups(interactions, ranked, count)
        .withColumn(
            "start", F.explode(F.sequence(F.lit(1), "depth", F.lit(_POSITIONS_PER_ROW)))
        )
        .repartition("user_id", "start")
        .withColumn(
            "position",
            F.explode(
                F.sequence(start, F.least(start + _POSITIONS_PER_ROW - 1, "depth"))
            ),
        )
        .transform(join_lookup, ranked, ["shelf", "position"])
        .filter(score >= F.col("bar"))
        .groupBy("user_id", "item_id")
        .agg(F.max(score).alias("score"))
        .join(
            interactions.filter(F.col("shelf") == _GLOBAL_GROUP),
            ["user_id", "item_id"],
            "left_anti",
        )
    )
    return top_n(candidates, [F.desc("score"), "item_id"], count, ["user_id"]).drop(
        "score"
    )
