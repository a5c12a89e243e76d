"""Equi-joins for skewed keys. No broadcast hints are used: Spark decides from runtime size statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PAIRS_PER_TASK = 250_000


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup table with few rows per key. Null keys never match.

    A small lookup is broadcast. A large one is shuffled, and adaptive query execution (AQE) splits the skewed
    partitions, but only if the join shares no shuffle with an upstream or downstream aggregation. A null-safe
    comparison partitions differently from a ``groupBy`` on the same keys, which prevents that sharing.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    # Exclude nulls in the join condition: filtering the lookup would prevent it from reusing a shuffle of ``rows``.
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) & F.col(key).isNotNull()
        for key, alias in aliases.items()
    ]
    return rows.join(lookup.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def join_salted(
    left: DataFrame, right: DataFrame, key: str, estimated_pairs: Column
) -> DataFrame:
    """Perform a many-to-many inner join, salting hot keys to distribute their output across tasks.

    AQE sees only a join's input size, not its fan-out. ``estimated_pairs`` estimates the output rows per key,
    and must use columns that exist on both sides and are determined by the key. For a hot key, left rows
    are hashed into several salt buckets and right rows are replicated to each bucket.
    """
    spark = left.sparkSession
    num_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    num_salts = F.least(
        F.floor(estimated_pairs / PAIRS_PER_TASK) + 1, F.lit(4 * num_partitions)
    )
    common_cols = [name for name in left.columns if name in right.columns]
    salted_left = left.withColumn("_salt", F.pmod(F.xxhash64(*left.columns), num_salts))
    replicated_right = right.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    join_keys = [key, "_salt", *(name for name in common_cols if name != key)]
    return (
        salted_left.repartition(num_partitions, *join_keys)
        .join(replicated_right, join_keys)
        .drop("_salt")
    )
