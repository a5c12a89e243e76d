"""Ranking, row numbering and top-N operators that avoid a global window over all rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.times import round_down
from shoptrail.operators.joins import join_lookup
from shoptrail.operators.ordered import with_running_aggregates

_TIE_BUCKETS = 256


def with_rank_stats(
    df: DataFrame, measures: Mapping[str, Column], keys: Sequence[str] = ()
) -> DataFrame:
    """Rank the rows within each key by integer measures, in ascending order.

    Each measure adds ``<name>_rank``, the 1-based dense rank; ``<name>_ahead``, the number of rows with a
    strictly smaller value; and ``<name>_field``, the total number of rows for the key.

    Only a histogram of the value combinations is sorted, so measures should have low cardinality. This holds
    for day counts and event counts: n events yield fewer than sqrt(2n) distinct counts.
    """
    value_cols = {
        f"_{name}_value": measure.cast("long") for name, measure in measures.items()
    }
    values_df = df.withColumns(value_cols)
    key_window = Window.partitionBy(*keys)

    stats_df = values_df.groupBy(*keys, *value_cols).count()
    for name, value_col in zip(measures, value_cols, strict=True):
        rank_window = key_window.orderBy(value_col)
        preceding_count = F.sum("count").over(
            rank_window.rangeBetween(Window.unboundedPreceding, -1)
        )
        stats_df = stats_df.select(
            "*",
            F.dense_rank().over(rank_window).alias(f"{name}_rank"),
            F.coalesce(preceding_count, F.lit(0)).alias(f"{name}_ahead"),
            F.sum("count").over(key_window).alias(f"{name}_field"),
        )
    return join_lookup(
        values_df, stats_df.drop("count"), [*keys, *value_cols], "left"
    ).drop(*value_cols)


def dense_ranks(
    df: DataFrame, column: str, descending: bool = False, width: int = 1 << 20
) -> DataFrame:
    """Return each distinct value of an integer column with its dense ``rank``.

    Supports high-cardinality columns such as amounts: value ranges of size ``width`` are ranked in parallel.
    """
    sort_key = -F.col(column) if descending else F.col(column)
    distinct_df = (
        df.select(column).distinct().withColumns({"_order": sort_key, "rank": F.lit(1)})
    )
    ranked_df = with_running_aggregates(
        distinct_df, [], ["_order"], round_down("_order", width), {"rank": F.sum}
    )
    return ranked_df.select(column, F.col("rank").cast("int"))


def with_position(
    df: DataFrame,
    keys: Sequence[str],
    value: Column,
    id_col: str,
    large: Column | None = None,
) -> DataFrame:
    """Add ``position``, a 1-based row number within each key, in ascending order of a count-like value.

    Ties are broken by a hash of ``id_col``, which gives the same order for every key and distributes large
    groups of tied rows across tasks. If the ``large`` predicate is given, only matching keys are sliced.
    """
    sort_bucket = value.cast("long") * _TIE_BUCKETS + F.pmod(
        F.xxhash64(id_col), F.lit(_TIE_BUCKETS)
    )
    slice_by = (
        F.col("_lane") if large is None else F.when(large, F.col("_lane")).otherwise(0)
    )
    bucketed_df = df.withColumns({"_lane": sort_bucket, "position": F.lit(1)})
    return with_running_aggregates(
        bucketed_df, keys, ["_lane", id_col], slice_by, {"position": F.sum}
    ).drop("_lane")


def top_n(
    df: DataFrame, order_by: Sequence[Column | str], n: int, keys: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``n`` rows per key, with a 1-based row number in ``place``.

    For ``n`` up to 1,000, each task keeps only its local top rows before the shuffle.
    """
    candidates_df = df if keys else df.orderBy(*order_by).limit(n)
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    non_key_cols = [name for name in df.columns if name not in keys]
    return candidates_df.select(*keys, row_number.alias("place"), *non_key_cols).filter(
        F.col("place") <= n
    )
