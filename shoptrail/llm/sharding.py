"""Stratified sharding: interleave sources proportionally so each shard preserves the corpus's source distribution."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.llm.frames import with_running_total, make_temp_column_names, uniform


def assign_shards(
    docs: DataFrame, n_shards: int, seed: int = 0, key_cols: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Add ``shard`` and ``slot``, the contiguous row index within the shard. Both are zero-based.

    Each source is shuffled by a seeded hash of ``key_cols``. The row with rank ``r`` out of ``n`` gets the
    fractional rank ``(r + u) / n``, which spreads the source evenly between 0 and 1. The offset ``u`` is sampled
    per source so that small sources do not all cluster in the middle. Sorting by fractional rank interleaves the
    sources, and splitting that order into equal ranges gives shards whose row counts differ by at most one.
    Each shard, like any contiguous range of slots, matches the source distribution.

    Rows with duplicate keys, including null keys, get adjacent ranks and separate slots. If there are fewer rows
    than shards, some shards are empty.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    rank_col, position_col = make_temp_column_names(docs, "rank", "position")
    source, row_weight = F.col("source"), F.lit(1)

    ranked = with_running_total(
        docs, source, uniform(seed, *key_cols), key_cols, row_weight, rank_col
    )
    fractional_rank = (F.col(rank_col)["before"] + uniform(seed, source)) / F.col(
        rank_col
    )["total"]
    interleaved = with_running_total(
        ranked, F.lit(0), fractional_rank, [source], row_weight, position_col
    )

    index = F.col(position_col)["before"]
    total = F.col(position_col)["total"]
    shard = F.call_function("div", index * n_shards, total)
    shard_start = F.call_function("div", shard * total + n_shards - 1, F.lit(n_shards))
    return interleaved.withColumns(
        {"shard": shard.cast("int"), "slot": index - shard_start}
    ).drop(rank_col, position_col)


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write each shard to a new ``shard=<n>`` partition directory. Reading its files by name preserves slot order."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)
