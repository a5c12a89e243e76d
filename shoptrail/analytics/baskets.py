"""Market basket analysis. All functions ignore duplicates and include every user, however active.

A reseller or a shared guest account may have bought a large part of the catalog. Enumerating all pairs in
such a basket is infeasible, so each function avoids doing so while still returning exact results.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.analytics.categories import with_category_name
from shoptrail.functions.counters import is_type
from shoptrail.operators.components import connected_components
from shoptrail.operators.joins import join_lookup, join_salted
from shoptrail.sources.scratch import materialize


def _get_distinct_purchases(behaviors: DataFrame) -> DataFrame:
    """Return distinct user-item purchases, with each user's basket size and each item's buyer count."""
    purchases = behaviors.filter(is_type("buy")).select("user_id", "item_id").distinct()
    basket_sizes = purchases.groupBy("user_id").agg(F.count("*").alias("basket"))
    buyer_counts = purchases.groupBy("item_id").agg(F.count("*").alias("buyers"))
    return materialize(
        join_lookup(
            join_lookup(purchases, basket_sizes, ["user_id"]), buyer_counts, ["item_id"]
        )
    )


def _filter_linkable_purchases(purchases: DataFrame) -> DataFrame:
    """Drop single-item baskets and single-buyer items, which cannot contribute to a pair with two common buyers."""
    return purchases.filter((F.col("basket") > 1) & (F.col("buyers") > 1))


def find_copurchase_pairs(behaviors: DataFrame) -> DataFrame:
    """Return item pairs with at least two common buyers, along with each pair's lift.

    Uses prefix filtering: each item's buyer with the largest basket is excluded from the self-join. Of two common
    buyers, the lower-ranked one is excluded for neither item, so every qualifying pair is still found. At most one
    common buyer is excluded, and one lookup per pair adds that buyer back. The largest basket is never expanded
    into pairs, and other large baskets are expanded only where they overlap an even larger one.
    """
    purchases = _get_distinct_purchases(behaviors)
    linkable = _filter_linkable_purchases(purchases)
    top_buyers = linkable.groupBy("item_id").agg(
        F.max(F.struct("basket", "user_id")).alias("aside")
    )
    prefix_rows = join_lookup(linkable, top_buyers, ["item_id"]).filter(
        F.col("user_id") != F.col("aside.user_id")
    )

    def build_join_side(suffix: str) -> DataFrame:
        renames = {
            "item_id": f"item_{suffix}",
            "buyers": f"buyers_{suffix}",
            "aside": f"aside_{suffix}",
        }
        return prefix_rows.withColumnsRenamed(renames)

    # Only the lower-ranked excluded buyer can be a common buyer: the higher one outranks all buyers of the other item.
    a_ranks_lower = F.col("aside_a") <= F.col("aside_b")
    candidates = (
        join_salted(
            build_join_side("a"), build_join_side("b"), "user_id", F.pow("basket", 2)
        )
        .filter(F.col("item_a") < F.col("item_b"))
        .groupBy(
            "item_a",
            "item_b",
            "buyers_a",
            "buyers_b",
            F.least("aside_a", "aside_b")["user_id"].alias("user_id"),
            F.when(a_ranks_lower, F.col("item_b"))
            .otherwise(F.col("item_a"))
            .alias("item_id"),
        )
        .count()
    )
    purchase_lookup = linkable.select("user_id", "item_id", F.lit(1).alias("set_aside"))
    common_buyers = F.col("count") + F.coalesce("set_aside", F.lit(0))
    total_buyers = purchases.agg(F.count_distinct("user_id")).scalar()
    lift = (
        common_buyers.cast("double")
        * total_buyers
        / (F.col("buyers_a").cast("double") * F.col("buyers_b"))
    )
    return (
        join_lookup(candidates, purchase_lookup, ["user_id", "item_id"], "left")
        .filter(common_buyers >= 2)
        .select(
            "item_a",
            "item_b",
            common_buyers.alias("common_buyers"),
            "buyers_a",
            "buyers_b",
            lift.alias("lift"),
        )
    )


def _build_spanning_edges(purchases: DataFrame) -> DataFrame:
    """Build a sparse edge list ``a, b`` with the same connected components as all pairs with two common buyers.

    Two users who share two items form a 4-cycle in the user-item graph. Each cycle is found from its
    highest-degree node (``corner``) by following only two-hop paths through lower-degree nodes (Chiba and
    Nishizeki, 1985), which avoids fan-out at large baskets and best sellers. If the corner is an item, two
    paths to the same endpoint yield an edge to that item. If it is a user, all items on the paths to the same
    other user belong to one component and are connected as a star.
    """
    user = F.struct(
        F.col("basket").alias("degree"),
        F.lit(False).alias("is_item"),
        F.col("user_id").alias("id"),
    )
    item = F.struct(
        F.col("buyers").alias("degree"),
        F.lit(True).alias("is_item"),
        F.col("item_id").alias("id"),
    )
    edges = _filter_linkable_purchases(purchases).select(
        F.stack(F.lit(2), user, item, item, user).alias("via", "end")
    )
    corner_edges = edges.filter(F.col("end") > F.col("via")).withColumnRenamed(
        "end", "corner"
    )
    paths = join_salted(edges, corner_edges, "via", F.pow("via.degree", 2)).filter(
        F.col("corner") > F.col("end")
    )

    endpoint_keys = ["is_item", "corner", "end"]
    paths = paths.select(
        "corner.is_item",
        *(F.col(node)["id"].alias(node) for node in ("corner", "end", "via")),
    )
    cycles = (
        paths.groupBy(*endpoint_keys)
        .agg(F.min("via").alias("hub"), F.count("*").alias("paths"))
        .filter(F.col("paths") > 1)
    )
    item_edges = cycles.filter("is_item").select("corner", "end")
    star_edges = join_lookup(
        paths.filter(~F.col("is_item")), cycles, endpoint_keys
    ).select("hub", "via")
    return (
        item_edges.union(star_edges)
        .toDF("a", "b")
        .filter(F.col("a") != F.col("b"))
        .distinct()
    )


def find_copurchase_groups(behaviors: DataFrame) -> DataFrame:
    """Assign each purchased item to its connected component, linking items with at least two common buyers."""
    purchases = _get_distinct_purchases(behaviors)
    components = connected_components(_build_spanning_edges(purchases)).toDF(
        "item_id", "component"
    )
    members = materialize(
        purchases.select("item_id")
        .distinct()
        .join(components, "item_id", "left")
        .withColumn("component", F.coalesce("component", "item_id"))
    )
    groups = members.groupBy("component").agg(
        F.min("item_id").alias("group_id"), F.count("*").alias("group_size")
    )
    return join_lookup(members, groups, ["component"]).drop("component")


def find_frequent_category_sets(
    behaviors: DataFrame,
    category_lookup: DataFrame,
    min_support: Fraction = Fraction(1, 400),
    min_buyers: int = 4,
) -> DataFrame:
    """Mine frequent itemsets of any size from each user's purchased categories, using FP-Growth.

    A basket holds distinct category descriptions, so its size is bounded by the category table for any user.
    """
    baskets = materialize(
        with_category_name(behaviors.filter(is_type("buy")), category_lookup)
        .groupBy("user_id")
        .agg(F.collect_set("category_desc").alias("items"))
        .select("items")
    )
    basket_count = baskets.count()
    min_count = max(min_buyers, math.ceil(min_support * basket_count))
    # FPGrowth rounds minSupport * basket_count up. Subtract 0.5 so floating-point error cannot raise the threshold.
    fp_growth = FPGrowth(minSupport=min(1.0, (min_count - 0.5) / max(basket_count, 1)))
    fp_growth.setNumPartitions(baskets.sparkSession.sparkContext.defaultParallelism)
    return (
        fp_growth.fit(baskets)
        .freqItemsets.filter(F.col("freq") >= min_count)
        .select(
            F.sort_array("items").alias("category_set"),
            F.size("items").alias("set_size"),
            F.col("freq").alias("buyers"),
            F.try_divide("freq", F.lit(basket_count)).alias("support"),
        )
    )
