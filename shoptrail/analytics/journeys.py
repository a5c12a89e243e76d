"""Analysis of user-item journeys, from first view to purchase.

All functions ignore duplicates. Behaviors in the same second are treated as occurring in funnel order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.analytics.categories import with_category_name
from shoptrail.analytics.cleaning import deduplicate_behaviors
from shoptrail.domain import HOUR
from shoptrail.functions.counters import is_type
from shoptrail.operators.joins import join_lookup
from shoptrail.operators.ordered import aggregate_as_of
from shoptrail.sources.scratch import materialize

_USER_ITEM_KEY = ["user_id", "item_id"]
_JOURNEY_KEY = [*_USER_ITEM_KEY, "category_desc"]
# Pre-purchase touchpoint types, in ascending order of attribution priority.
_TOUCHPOINT_TYPES = ("pv", "fav", "cart")


def _timestamp_if_type(*behavior_types: str) -> Column:
    return F.when(is_type(*behavior_types), F.col("behavior_timestamp").cast("long"))


def compute_funnel(behaviors: DataFrame, category_lookup: DataFrame) -> DataFrame:
    """Count journeys per category description at each funnel stage: viewed, saved (favorite or cart), bought.

    ``bought_directly`` counts journeys with a purchase after a view and no save in between. Three min/max
    timestamps per journey determine everything except that distinction, which needs a second pass over saves only.
    """
    events = with_category_name(behaviors, category_lookup)
    first_view = F.col("first_view")
    journeys = events.groupBy(*_JOURNEY_KEY).agg(
        F.min(_timestamp_if_type("pv")).alias("first_view"),
        F.max(_timestamp_if_type("fav", "cart")).alias("last_save"),
        F.max(_timestamp_if_type("buy")).alias("last_buy"),
    )
    is_saved = F.col("last_save") >= first_view
    is_sold = F.col("last_buy") >= first_view
    stage_counts = journeys.groupBy("category_desc").agg(
        F.count(first_view).alias("viewed"),
        F.count_if(is_saved).alias("saved"),
        F.count_if(is_sold).alias("sold"),
    )
    bought_after_save = (
        join_lookup(
            events.filter(is_type("fav", "cart")),
            journeys.filter(is_saved & is_sold),
            _JOURNEY_KEY,
        )
        .filter(F.col("behavior_timestamp").between(first_view, F.col("last_buy")))
        .groupBy("category_desc")
        .agg(F.count_distinct(*_USER_ITEM_KEY).alias("bought"))
    )
    return (
        stage_counts.filter(F.col("viewed") > 0)
        .join(bought_after_save, "category_desc", "left")
        .fillna({"bought": 0})
        .withColumn("bought_directly", F.col("sold") - F.col("bought"))
        .drop("sold")
    )


def abandoned_carts(behaviors: DataFrame) -> DataFrame:
    """Return user-item pairs with no purchase since the last add-to-cart, with the number of subsequent views."""
    last_cart = F.col("last_cart_second")
    abandoned_carts = (
        deduplicate_behaviors(behaviors.filter(is_type("cart", "buy")))
        .groupBy(*_USER_ITEM_KEY)
        .agg(
            F.max(_timestamp_if_type("cart")).alias("last_cart_second"),
            F.count_if(is_type("cart")).alias("carts"),
            F.max(_timestamp_if_type("buy")).alias("last_buy"),
        )
        .filter(
            (F.col("carts") > 0)
            & F.coalesce(F.col("last_buy") < last_cart, F.lit(True))
        )
        .drop("last_buy")
    )
    views = join_lookup(
        behaviors.filter(is_type("pv")), abandoned_carts, _USER_ITEM_KEY
    )
    later_views = (
        deduplicate_behaviors(views.filter(F.col("behavior_timestamp") > last_cart))
        .groupBy(*_USER_ITEM_KEY)
        .agg(F.count("*").alias("later_views"))
    )
    return abandoned_carts.join(later_views, _USER_ITEM_KEY, "left").fillna(
        {"later_views": 0}
    )


def attribute_last_touch(behaviors: DataFrame) -> DataFrame:
    """Attribute each purchase to the user's latest touchpoint on the item. Ties prefer cart, favorite, then view."""
    event_time = F.col("behavior_timestamp").cast("long")
    purchases = materialize(
        behaviors.filter(is_type("buy"))
        .select(*_USER_ITEM_KEY, "category_id", event_time.alias("second"))
        .distinct()
    )

    # Encode timestamp and priority in one number, so a plain max selects the latest, highest-priority touchpoint.
    touch_types = F.array(*map(F.lit, _TOUCHPOINT_TYPES))
    encoded_touch = (
        event_time * len(_TOUCHPOINT_TYPES)
        + F.array_position(touch_types, F.col("behavior_type"))
        - 1
    )
    touchpoints = join_lookup(
        behaviors.filter(is_type(*_TOUCHPOINT_TYPES)),
        purchases.select(*_USER_ITEM_KEY).distinct(),
        _USER_ITEM_KEY,
        "left_semi",
    )
    touchpoints = touchpoints.select(
        *_USER_ITEM_KEY, event_time.alias("second"), encoded_touch.alias("touch")
    )

    return aggregate_as_of(
        purchases, touchpoints, _USER_ITEM_KEY, "second", HOUR, {"touch": F.max}
    ).select(
        *_USER_ITEM_KEY,
        "category_id",
        F.col("second").alias("buy_second"),
        F.get(
            touch_types, F.pmod("touch", F.lit(len(_TOUCHPOINT_TYPES))).cast("int")
        ).alias("touch_type"),
        (F.col("second") - F.floor(F.col("touch") / len(_TOUCHPOINT_TYPES))).alias(
            "seconds_before"
        ),
    )


def compute_time_to_purchase(
    behaviors: DataFrame, category_lookup: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Compute quantiles of the seconds from a journey's first view to its next purchase, per category description.

    The quantiles are approximated with mergeable sketches and have a relative rank error of at most ``1 / accuracy``.
    """
    events = with_category_name(behaviors, category_lookup)
    first_views = (
        events.filter(is_type("pv"))
        .groupBy(*_JOURNEY_KEY)
        .agg(F.min(_timestamp_if_type("pv")).alias("first_view"))
    )
    # Deduplicating to one row per second bounds journey skew, so the join can reuse the ``first_views`` partitioning.
    purchase_times = (
        events.filter(is_type("buy"))
        .select(*_JOURNEY_KEY, "behavior_timestamp")
        .distinct()
    )
    seconds_to_purchase = F.col("behavior_timestamp") - F.col("first_view")
    quantiles = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}
    return (
        purchase_times.join(first_views, _JOURNEY_KEY)
        .filter(seconds_to_purchase >= 0)
        .groupBy(*_JOURNEY_KEY)
        .agg(F.min(seconds_to_purchase).alias("wait"))
        .groupBy("category_desc")
        .agg(
            F.count("*").alias("wait_count"),
            F.percentile_approx("wait", list(quantiles.values()), accuracy).alias(
                "waits"
            ),
        )
        .select(
            "category_desc",
            "wait_count",
            *(F.col("waits")[i].alias(name) for i, name in enumerate(quantiles)),
        )
    )
