"""In-session browsing analysis: transition counts, item PageRank and conversion probability."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.domain import BEHAVIORS, SESSION_GAP
from shoptrail.functions.counters import is_type, total
from shoptrail.operators.fixed_point import solve_fixed_point
from shoptrail.operators.joins import join_lookup
from shoptrail.operators.ordered import with_next
from shoptrail.sources.scratch import materialize

_ROWS_PER_SORT = 100_000


def _with_next_in_session(
    rows: DataFrame, *tiebreak_cols: str, ignore_repeats: bool = False
) -> DataFrame:
    """Add the user's following event as ``next``, which is null at the end of a session.

    Each user's rows are shuffled once and sorted together. Skewed users are instead sorted one second at a
    time, after which at most two rows per second are combined in a single task.
    """
    order_cols = ["behavior_timestamp", *tiebreak_cols]
    rows = rows.select("user_id", *order_cols)
    # Small enough to broadcast: at most one row per ``_ROWS_PER_SORT`` behaviors.
    skewed_users = F.broadcast(
        rows.groupBy("user_id").count().filter(F.col("count") > _ROWS_PER_SORT)
    )
    flagged = join_lookup(rows, skewed_users, ["user_id"], "left")
    is_skewed = F.col("count").isNotNull()
    if ignore_repeats:
        # Only a skewed user's duplicates could overload a task. The rest are dropped once sorting makes them adjacent.
        flagged = flagged.filter(~is_skewed).unionByName(
            flagged.filter(is_skewed).distinct()
        )
    transitions = with_next(
        flagged,
        ["user_id"],
        order_cols,
        F.when(is_skewed, F.col("behavior_timestamp")).otherwise(0),
    )
    if ignore_repeats:
        transitions = transitions.filter(
            ~F.col("next").eqNullSafe(F.struct(*order_cols))
        )
    gap_seconds = F.col("next.behavior_timestamp") - F.col("behavior_timestamp")
    return transitions.withColumn(
        "next", F.when(gap_seconds <= SESSION_GAP, F.col("next"))
    )


def count_behavior_transitions(behaviors: DataFrame) -> DataFrame:
    """Count in-session transitions between behavior types, with ``exit`` marking the end of a session.

    Behaviors in the same second are ordered view, favorite, cart, buy.
    """
    behavior_types = F.lit(list(BEHAVIORS))
    with_stage = behaviors.withColumn(
        "stage",
        F.array_position(behavior_types, F.col("behavior_type")).cast("int") - 1,
    )
    gap_seconds = F.col("next.behavior_timestamp") - F.col("behavior_timestamp")
    # Each window partition has at most five rows.
    share = F.col("moves") / F.sum("moves").over(Window.partitionBy("behavior_type"))
    return (
        _with_next_in_session(with_stage.filter(is_type(*BEHAVIORS)), "stage")
        .groupBy(
            F.get(behavior_types, "stage").alias("behavior_type"),
            F.coalesce(F.get(behavior_types, "next.stage"), F.lit("exit")).alias(
                "next_type"
            ),
        )
        .agg(F.count("*").alias("moves"), F.avg(gap_seconds).alias("mean_seconds"))
        .withColumn("share", share)
    )


def count_substitute_purchases(behaviors: DataFrame) -> DataFrame:
    """Count how often a user views one item and then buys another with no view in between. Ignores duplicates.

    Only consecutive events in a session are paired, so there are never more pairs than purchases.
    """
    events = behaviors.filter(is_type("pv", "buy")).select(
        "user_id", "behavior_timestamp", is_type("buy").alias("is_buy"), "item_id"
    )
    return (
        _with_next_in_session(events, "is_buy", "item_id", ignore_repeats=True)
        .filter(
            ~F.col("is_buy")
            & F.col("next.is_buy")
            & (F.col("next.item_id") != F.col("item_id"))
        )
        .groupBy(
            F.col("item_id").alias("viewed_item"),
            F.col("next.item_id").alias("bought_item"),
        )
        .agg(
            F.count("*").alias("switches"),
            F.count_distinct("user_id").alias("user_count"),
        )
    )


def count_item_transitions(behaviors: DataFrame) -> DataFrame:
    """Count view transitions from ``item_id`` to ``next_item``, which is null at session end. Ignores duplicates."""
    transitions = _with_next_in_session(
        behaviors.filter(is_type("pv")), "item_id", ignore_repeats=True
    )
    return transitions.groupBy("item_id", F.col("next.item_id").alias("next_item")).agg(
        F.count("*").alias("moves")
    )


def browse_rank(behaviors: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute each viewed item's PageRank and in-degree in the item transition graph.

    Teleportation is uniform over all items, including from dangling nodes. It therefore only scales the
    ranks, which can be solved with a constant of 1 per item and normalized at the end.
    """
    transitions = materialize(count_item_transitions(behaviors))
    is_item_change = F.col("next_item") != F.col("item_id")
    edges = transitions.filter(is_item_change).toDF("source", "target", "moves")
    weighted_edges = edges.withColumn("weight", F.col("moves").cast("double"))
    out_weight = F.sum(F.when(is_item_change, F.col("moves")))
    nodes = transitions.groupBy(F.col("item_id").alias("node")).agg(
        F.lit(1.0).alias("constant"),
        F.coalesce(damping / out_weight, F.lit(0.0)).alias("scale"),
    )

    raw_ranks = solve_fixed_point(weighted_edges, nodes, tolerance=1e-5)
    in_degrees = edges.groupBy(F.col("target").alias("node")).count()
    return raw_ranks.join(in_degrees, "node", "left").select(
        F.col("node").alias("item_id"),
        (F.col("value") / raw_ranks.agg(F.sum("value")).scalar()).alias("browse_rank"),
        F.coalesce("count", F.lit(0)).alias("in_links"),
    )


def count_category_transitions(behaviors: DataFrame) -> DataFrame:
    """Count transitions from browsing a category to a ``purchase``, to ``next_category``, or to session end."""
    events = behaviors.filter(is_type(*BEHAVIORS)).withColumn("is_buy", is_type("buy"))
    return (
        _with_next_in_session(events, "is_buy", "category_id")
        .filter(~F.col("is_buy"))
        .groupBy(
            "category_id",
            F.col("next.is_buy").eqNullSafe(True).alias("purchase"),
            F.when(~F.col("next.is_buy"), F.col("next.category_id")).alias(
                "next_category"
            ),
        )
        .agg(F.count("*").alias("moves"))
    )


def compute_conversion_probability(behaviors: DataFrame) -> DataFrame:
    """Compute each category's probability of leading to a purchase before the session ends.

    Models the observed transitions as a Markov chain. Self-transitions only delay the outcome, so they are
    excluded from the equations.
    """
    transitions = materialize(count_category_transitions(behaviors))
    leaves_category = ~F.col("next_category").eqNullSafe(F.col("category_id"))
    category_totals = transitions.groupBy("category_id").agg(
        F.sum("moves").alias("move_count"),
        F.sum(F.when(leaves_category, F.col("moves"))).alias("departures"),
        total(F.when(F.col("purchase"), F.col("moves"))).alias("purchases"),
    )
    # Edges are reversed because probability propagates from the destination category back to the origin.
    category_changes = transitions.filter(
        F.col("next_category") != F.col("category_id")
    )
    edges = join_lookup(category_changes, category_totals, ["category_id"]).select(
        F.col("next_category").alias("source"),
        F.col("category_id").alias("target"),
        (F.col("moves") / F.col("departures")).alias("weight"),
    )
    direct_probabilities = category_totals.select(
        F.col("category_id").alias("node"),
        (F.col("purchases") / F.col("departures")).alias("constant"),
    )
    probabilities = solve_fixed_point(edges, direct_probabilities, tolerance=2e-7).toDF(
        "category_id", "chance"
    )
    return category_totals.join(probabilities, "category_id").select(
        "category_id", "move_count", F.least("chance", F.lit(1.0)).alias("buy_chance")
    )
