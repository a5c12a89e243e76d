"""Recency, frequency and monetary (RFM) scoring of buyers.

``r`` is the number of days from the last purchase to an anchor day and ``f`` the number of purchases.
Buyers are dense-ranked on each metric; the top five ranks score 5 to 1 points and all others score 0.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.analytics.categories import join_named_listings, with_listing_count
from shoptrail.domain import BEHAVIORS, EXPORT_DAYS, SCORE_COLUMNS, DayRange
from shoptrail.functions.counters import is_type, sum_columns, type_counts
from shoptrail.functions.times import utc_day
from shoptrail.operators.joins import join_lookup
from shoptrail.operators.ranking import dense_ranks, top_n, with_rank_stats
from shoptrail.sources.scratch import materialize

MAX_POINTS = 5


def _rank_to_points(rank_column: str) -> Column:
    return F.greatest(MAX_POINTS + 1 - F.col(rank_column), F.lit(0))


def _with_rf_ranks(buyers: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    return with_rank_stats(buyers, {"r": F.col("r"), "f": -F.col("f")}, keys)


def get_listed_purchases(behaviors: DataFrame, categories: DataFrame) -> DataFrame:
    """Return purchases in listed categories, with the category code's ``listings`` count as the scoring weight."""
    return with_listing_count(behaviors.filter(is_type("buy")), categories).filter(
        F.col("listings") > 0
    )


def compute_recency_frequency(
    purchases: DataFrame, anchor: date = EXPORT_DAYS.day_after, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute ``r`` and ``f`` per buyer from weighted purchases."""
    return purchases.groupBy(*keys, "user_id").agg(
        F.datediff(F.lit(anchor), F.max("day")).alias("r"), F.sum("listings").alias("f")
    )


def with_scores(buyers: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Add ranks, points and the total ``score`` to rows with ``r`` and ``f``. Ranks are partitioned by ``keys``."""
    return (
        _with_rf_ranks(buyers, keys)
        .withColumns(
            {"r_score": _rank_to_points("r_rank"), "f_score": _rank_to_points("f_rank")}
        )
        .withColumn("score", F.col("r_score") + F.col("f_score"))
        .select(
            *(name for name in buyers.columns if name not in SCORE_COLUMNS),
            *SCORE_COLUMNS,
        )
    )


def buyer_scores(
    behaviors: DataFrame, categories: DataFrame, anchor: date = EXPORT_DAYS.day_after
) -> DataFrame:
    """Score all users with a purchase in a listed category."""
    return with_scores(
        compute_recency_frequency(get_listed_purchases(behaviors, categories), anchor)
    )


def score_buyers_from_joined(
    joined: DataFrame, anchor: date = EXPORT_DAYS.day_after
) -> DataFrame:
    """Compute ``buyer_scores`` from behaviors already joined to categories, with one row per listing."""
    return with_scores(
        compute_recency_frequency(
            joined.filter(is_type("buy")).withColumn("listings", F.lit(1)), anchor
        )
    )


def join_counts_with_scores(counts: DataFrame, scores: DataFrame) -> DataFrame:
    """Join behavior counts with scores to build the user serving rows. Users without a score are dropped."""
    return counts.join(scores, "user_id").withColumn("f", F.col("f").cast("int"))


def compute_scored_counts(
    behaviors: DataFrame, categories: DataFrame, anchor: date = EXPORT_DAYS.day_after
) -> DataFrame:
    """Compute the ``join_counts_with_scores`` result in one pass over behaviors, for when neither input is stored."""
    is_listed_buy = is_type("buy") & (F.col("listings") > 0)
    buyers = (
        with_listing_count(behaviors, categories)
        .groupBy("user_id")
        .agg(
            *type_counts(),
            F.datediff(F.lit(anchor), F.max(F.when(is_listed_buy, F.col("day")))).alias(
                "r"
            ),
            F.sum(F.when(is_listed_buy, F.col("listings"))).cast("int").alias("f"),
        )
        .filter(F.col("f") > 0)
    )
    return with_scores(materialize(buyers))


def get_top_scored_buyers(scores: DataFrame, limit: int = 5) -> DataFrame:
    """Return the highest-scoring buyers, breaking ties by ascending user id."""
    return top_n(
        scores.select("user_id", "r", "f", "score"), [F.desc("score"), "user_id"], limit
    )


def compute_quintile_scores(buyers: DataFrame) -> DataFrame:
    """Score buyers by their ``r`` and ``f`` quintiles. Tied values get the same score."""

    def quintile_score(metric: str) -> Column:
        quintile = F.expr(
            f"({MAX_POINTS} * {metric}_ahead) div greatest({metric}_field - 1, 1)"
        )
        return F.greatest(MAX_POINTS - quintile, F.lit(1)).cast("int")

    return (
        _with_rf_ranks(buyers)
        .select(
            *buyers.columns,
            quintile_score("r").alias("r_score"),
            quintile_score("f").alias("f_score"),
        )
        .withColumn("score", F.col("r_score") + F.col("f_score"))
    )


def compute_scores_by_category(
    behaviors: DataFrame, categories: DataFrame, anchor: date = EXPORT_DAYS.day_after
) -> DataFrame:
    """Rank and score buyers separately within each category description."""
    purchases = join_named_listings(behaviors.filter(is_type("buy")), categories)
    return with_scores(
        compute_recency_frequency(purchases, anchor, ["category_desc"]),
        ["category_desc"],
    )


def compute_daily_scores(
    behaviors: DataFrame, categories: DataFrame, anchor_days: DayRange
) -> DataFrame:
    """Compute score snapshots as of the start of each ``anchor_day`` in one pass over the purchases.

    A buyer's metrics are valid from the day after one purchase day through the next purchase day, so each
    purchase day is exploded into exactly the snapshots in that interval.
    """
    # The window input has at most one row per user and calendar day.
    user_window = Window.partitionBy("user_id").orderBy("day")
    snapshot_rows = (
        get_listed_purchases(behaviors, categories)
        .groupBy("user_id", "day")
        .agg(F.sum("listings").alias("buys"))
        .select(
            "user_id",
            "day",
            F.sum("buys").over(user_window).alias("f"),
            F.greatest(F.date_add("day", 1), F.lit(anchor_days.first)).alias("since"),
            F.least(F.lead("day").over(user_window), F.lit(anchor_days.last)).alias(
                "until"
            ),
        )
        .filter(F.col("since") <= F.col("until"))
        .withColumn("anchor_day", F.explode(F.sequence("since", "until")))
    )
    buyers = snapshot_rows.select(
        "anchor_day", "user_id", F.datediff("anchor_day", "day").alias("r"), "f"
    )
    return with_scores(buyers, ["anchor_day"])


def count_score_transitions(snapshots: DataFrame) -> DataFrame:
    """Count buyers per day-over-day score transition in the output of ``compute_daily_scores``.

    ``previous_score`` is null in a buyer's first snapshot.
    """
    # The window input has at most one row per user and calendar day.
    previous_score = F.lag("score").over(
        Window.partitionBy("user_id").orderBy("anchor_day")
    )
    transitions = snapshots.select(
        "anchor_day", previous_score.alias("previous_score"), "score"
    )
    return transitions.groupBy(*transitions.columns).agg(
        F.count("*").alias("user_count")
    )


def build_score_matrix(scored_counts: DataFrame) -> DataFrame:
    """Aggregate ``compute_scored_counts`` output into user and behavior counts per recency and frequency score."""
    segments = scored_counts.groupBy("r_score", "f_score").agg(
        F.count("*").alias("user_count"), *sum_columns(*BEHAVIORS)
    )
    # The unpartitioned window is safe because there are at most 36 segments.
    user_share = F.col("user_count") / F.sum("user_count").over(Window.partitionBy())
    return segments.select(
        "r_score", "f_score", "user_count", user_share.alias("user_share"), *BEHAVIORS
    )


def compute_rfm_from_orders(orders: DataFrame) -> DataFrame:
    """Compute customer RFM scores, including monetary value, as of the day after the last order.

    Prices are rounded to whole cents before summing, so totals and their ranks are exact.
    """
    price = F.col("o_totalprice")
    valid_orders = orders.dropna(subset=["o_custkey", "o_orderdate"]).filter(
        F.abs(price) < float("inf")
    )
    customers = materialize(
        valid_orders.groupBy("o_custkey").agg(
            F.max(utc_day(F.unix_seconds("o_orderdate"))).alias("last_day"),
            F.count("*").alias("f"),
            F.sum((price.cast("decimal(19,2)") * 100).cast("long")).alias("m_cents"),
        )
    )
    anchor = customers.agg(F.date_add(F.max("last_day"), 1)).scalar()
    rf_scores = with_scores(customers.withColumn("r", F.datediff(anchor, "last_day")))
    monetary_ranks = dense_ranks(
        customers, "m_cents", descending=True
    ).withColumnRenamed("rank", "m_rank")
    return (
        join_lookup(rf_scores, monetary_ranks, ["m_cents"])
        .withColumn("m_score", _rank_to_points("m_rank"))
        .withColumn("score", F.col("score") + F.col("m_score"))
        .select(
            "o_custkey", *SCORE_COLUMNS[:-1], "m_cents", "m_rank", "m_score", "score"
        )
    )
