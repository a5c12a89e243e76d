"""Exact set-similarity join for finding users who interact with mostly the same items."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.operators.joins import join_lookup, join_salted
from shoptrail.operators.ranking import with_position
from shoptrail.sources.scratch import materialize

# To qualify for a full set comparison, a pair needs one prefix match, plus one more per this many items.
_ITEMS_PER_PREFIX_MATCH = 24
# Number of 64-bit words in the bitmap that each user's items are hashed into.
_BITMAP_WORDS = 2


def _required_prefix_matches(size: Column) -> Column:
    return 1 + F.floor(size / _ITEMS_PER_PREFIX_MATCH)


def _ceil_fraction(value: Column, ratio: Fraction) -> Column:
    """Compute ``ceil(value * ratio)`` with integer arithmetic to avoid floating-point error."""
    return F.call_function(
        "div", value * ratio.numerator + ratio.denominator - 1, F.lit(ratio.denominator)
    )


def _build_ordered_item_sets(behaviors: DataFrame, min_items: int) -> DataFrame:
    """Return each user's distinct items with set ``size``, set ``bitmap`` and item ``position`` (rarest first)."""
    user_items = behaviors.select("user_id", "item_id").distinct()
    bit_index = F.pmod(F.hash("item_id"), F.lit(64 * _BITMAP_WORDS))
    bit_mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit_index % 64)
    words = (
        F.bit_or(F.when(F.floor(bit_index / 64) == word, bit_mask).otherwise(0))
        for word in range(_BITMAP_WORDS)
    )
    user_stats = user_items.groupBy("user_id").agg(
        F.count("*").alias("size"), F.array(*words).alias("bitmap")
    )
    eligible_users = user_stats.filter(F.col("size") >= min_items)
    item_frequencies = user_items.groupBy("item_id").agg(F.count("*").alias("audience"))
    enriched_items = materialize(
        join_lookup(
            join_lookup(user_items, eligible_users, ["user_id"]),
            item_frequencies,
            ["item_id"],
        )
    )
    frequency_bucket = F.floor(F.log2("audience") * 8)
    return materialize(
        with_position(
            enriched_items,
            ["user_id"],
            frequency_bucket,
            "item_id",
            large=F.col("size") > 10_000,
        )
    )


def _required_overlap(threshold: Fraction) -> Column:
    return _ceil_fraction(
        F.col("small_size") + F.col("large_size"), threshold / (1 + threshold)
    )


def _join_on_prefix_items(item_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Self-join the item sets, returning a row per item in the prefixes of both a ``small`` and a ``large`` set.

    The smaller set's prefix is only slightly longer than the part that may be missing from the larger set: 1/3 at a
    threshold of 1/2. Popular items are therefore joined only if they make up nearly all of a pair's required overlap.
    """

    def get_prefix_items(side: str, min_overlap_ratio: Fraction) -> DataFrame:
        size = F.col("size")
        prefix = item_sets.filter(
            F.col("position")
            <= size
            - _ceil_fraction(size, min_overlap_ratio)
            + _required_prefix_matches(size)
        )
        renames = {name: f"{side}_{name}" for name in ("size", "position", "bitmap")}
        return prefix.withColumnsRenamed({"user_id": side, **renames})

    large_prefixes = get_prefix_items("large", threshold)
    small_prefixes = get_prefix_items("small", 2 * threshold / (1 + threshold))
    return join_salted(large_prefixes, small_prefixes, "item_id", F.pow("audience", 2))


def find_similar_users(
    behaviors: DataFrame, threshold: Fraction = Fraction(1, 2), min_items: int = 10
) -> DataFrame:
    """Find all user pairs whose item sets have a Jaccard similarity of at least ``threshold``. Ignores duplicates.

    Uses prefix filtering (Wang, Li and Feng, 2012): with items sorted rarest first, the first few items shared by a
    qualifying pair fall within a prefix of each set whose length depends on the two set sizes. Only the prefixes are
    joined. Large sets need multiple prefix matches. Small sets are pruned by a bitmap filter, where each differing
    bit implies a differing item. The filters produce no false negatives.
    """
    item_sets = _build_ordered_item_sets(behaviors, min_items)
    min_overlap = _required_overlap(threshold)
    small_size = F.col("small_size")
    large_size = F.col("large_size")
    xor_words = (
        F.col("small_bitmap")[word].bitwiseXOR(F.col("large_bitmap")[word])
        for word in range(_BITMAP_WORDS)
    )
    pair_keys = ["small", "large", "small_size", "large_size"]
    candidates = (
        _join_on_prefix_items(item_sets, threshold)
        .filter(
            (F.struct(small_size, "small") < F.struct(large_size, "large"))
            & (small_size >= min_overlap)
        )
        .filter(
            F.least(
                small_size - F.col("small_position"),
                large_size - F.col("large_position"),
            )
            >= min_overlap - _required_prefix_matches(small_size)
        )
        .filter(
            sum(map(F.bit_count, xor_words))
            <= small_size + large_size - 2 * min_overlap
        )
        .groupBy(*pair_keys)
        .count()
        .filter(
            F.col("count") >= F.least(_required_prefix_matches(small_size), min_overlap)
        )
        .select(*pair_keys)
    )

    small_items = item_sets.select(
        F.col("user_id").alias("small"), F.col("size").alias("small_size"), "item_id"
    )
    large_items = item_sets.select(F.col("user_id").alias("large"), "item_id")
    probes = join_salted(small_items, candidates, "small", F.pow("small_size", 2))
    overlap = F.col("count")
    return (
        join_lookup(probes, large_items, ["large", "item_id"], "left_semi")
        .groupBy(*pair_keys)
        .count()
        .filter(overlap >= min_overlap)
        .select(
            F.least("small", "large").alias("user_a"),
            F.greatest("small", "large").alias("user_b"),
            overlap.alias("shared_items"),
            (overlap / (F.col("small_size") + F.col("large_size") - overlap)).alias(
                "similarity"
            ),
        )
    )
