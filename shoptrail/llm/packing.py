"""Pack documents into training sequences of several allowed lengths, using variable-capacity best-fit bin packing."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right, insort
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.llm.frames import join_attributes, text_or_empty
from shoptrail.sources.scratch import materialize

_PIECE_SCHEMA = "doc_id bigint, text_hash bigint, copy bigint, start bigint, length int"
_PLACEMENT_SCHEMA = f"{_PIECE_SCHEMA}, sequence_id bigint, capacity int, offset int"
_COPIES_PER_RUN = 4_096


def attention_costs(
    capacities: Sequence[int], crossover: int = 32_768
) -> dict[int, float]:
    """Return the training cost per sequence length. At ``crossover`` tokens, attention is half of the total cost."""
    return {capacity: capacity * (1 + capacity / crossover) for capacity in capacities}


def _estimate_greedy_fill(capacity: int, pending: list[int]) -> int:
    """Return a new bin's load after greedily adding the longest pieces that fit. ``pending`` must be sorted ascending."""
    free_space, end = capacity, len(pending)
    while end := bisect_right(pending, free_space, 0, end):
        end -= 1
        free_space -= pending[end]
    return capacity - free_space


def best_fit_decreasing(
    lengths: Sequence[int], costs: Mapping[int, float]
) -> tuple[list[int], list[int], list[int]]:
    """Return each piece's bin and offset, and each bin's capacity. ``lengths`` must be positive and sorted descending.

    Each piece goes into the open bin where it leaves the least free space. If none fits, a new bin is opened with the
    capacity that has the lowest cost per token when filled from the pending pieces. Finally, each bin is shrunk to the
    cheapest capacity that holds its contents.
    """
    pending = list(reversed(lengths))
    free_spaces: list[int] = []
    bins_by_free_space: dict[int, list[int]] = defaultdict(list)
    bins, offsets, bin_loads = [], [], []
    for length in lengths:
        best_fit_index = bisect_left(free_spaces, length)
        if best_fit_index < len(free_spaces):
            free_space = free_spaces[best_fit_index]
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                del free_spaces[best_fit_index]
        else:
            sizes = (size for size in sorted(costs) if size >= length)
            free_space = min(
                sizes,
                key=lambda size: costs[size] / _estimate_greedy_fill(size, pending),
            )
            bin_id = len(bin_loads)
            bin_loads.append(0)
        bins.append(bin_id)
        offsets.append(bin_loads[bin_id])
        bin_loads[bin_id] += pending.pop()
        if free_space > length:
            if not bins_by_free_space[free_space - length]:
                insort(free_spaces, free_space - length)
            bins_by_free_space[free_space - length].append(bin_id)
    capacities = [
        min((size for size in sorted(costs) if size >= load), key=costs.get)
        for load in bin_loads
    ]
    return bins, offsets, capacities


def _doc_key_columns() -> dict[str, Column]:
    return {
        "doc_id": F.col("doc_id").cast("long"),
        "text_hash": F.xxhash64(text_or_empty()),
    }


def _explode_copies(doc_counts: DataFrame) -> DataFrame:
    """Replicate each row ``count`` times with a zero-based ``copy`` index, repartitioning index ranges to avoid skew."""
    num_partitions = int(
        doc_counts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    first, last = F.col("first"), F.col("count") - 1
    ranges = doc_counts.withColumn(
        "first", F.explode(F.sequence(F.lit(0), last, F.lit(_COPIES_PER_RUN)))
    )
    copy_indices = F.sequence(first, F.least(first + _COPIES_PER_RUN - 1, last))
    return ranges.repartition(num_partitions, *ranges.columns).withColumn(
        "copy", F.explode(copy_indices)
    )


def _split_into_pieces(docs: DataFrame, length: Column, max_length: int) -> DataFrame:
    doc_sizes = docs.select(
        *(column.alias(name) for name, column in _doc_key_columns().items()),
        length.cast("long").alias("size"),
    )
    doc_counts = (
        doc_sizes.withColumn("size", F.greatest("size", F.lit(0)))
        .groupBy("doc_id", "text_hash", "size")
        .count()
    )
    starts = F.sequence(
        F.lit(0), F.greatest(F.col("size") - 1, F.lit(0)), F.lit(max_length)
    )
    return (
        _explode_copies(doc_counts)
        .withColumn("start", F.explode(starts))
        .select(
            "doc_id",
            "text_hash",
            "copy",
            "start",
            F.least(F.col("size") - F.col("start"), F.lit(max_length))
            .cast("int")
            .alias("length"),
        )
    )


def pack_documents(
    docs: DataFrame,
    length: Column,
    costs: Mapping[int, float],
    lane_pieces: int = 2_000,
) -> DataFrame:
    """Assign every token of every document to a sequence whose length is one of the keys of ``costs``.

    Returns one row per piece: ``doc_id``, ``text_hash``, ``copy``, its ``start`` and ``length`` in the document, and
    its assigned ``sequence_id``, ``capacity`` and ``offset``. Only documents longer than the longest sequence
    are split. Duplicate rows are packed separately, with a zero-based ``copy`` index. A document with a null or
    non-positive length gets one row of length 0 and no sequence. The result is deterministic.

    Pieces are hash-partitioned into lanes of about ``lane_pieces``, which are packed in parallel. Each lane has the
    corpus's length distribution, so partitioning costs about one partly filled sequence per lane.
    """
    if not costs or min(costs) < 1:
        raise ValueError(
            "sequence lengths must be positive, and there must be at least one"
        )
    costs = dict(costs)
    pieces = materialize(_split_into_pieces(docs, length, max(costs)))
    num_lanes = max(math.ceil(pieces.count() / lane_pieces), 1)

    def pack_lane(lane: pa.Table) -> pa.Table:
        lane = lane.sort_by([("length", "descending"), ("lot", "ascending")])
        bins, offsets, capacities = best_fit_decreasing(
            lane["length"].to_pylist(), costs
        )
        return (
            lane.append_column(
                "sequence_id",
                pa.array(np.array(bins) * num_lanes + lane["lane"][0].as_py()),
            )
            .append_column("capacity", pa.array(capacities, pa.int32()).take(bins))
            .append_column("offset", pa.array(offsets, pa.int32()))
            .drop_columns(["lot", "lane"])
        )

    piece_hash = F.xxhash64("doc_id", "text_hash", "copy", "start")
    partitioned = pieces.filter(F.col("length") > 0).withColumns(
        {"lot": piece_hash, "lane": F.pmod(piece_hash, F.lit(num_lanes))}
    )
    placements = partitioned.groupBy("lane").applyInArrow(pack_lane, _PLACEMENT_SCHEMA)
    return placements.unionByName(
        pieces.filter(F.col("length") == 0), allowMissingColumns=True
    )


def materialize_sequences(
    placements: DataFrame,
    docs: DataFrame,
    encode: Callable[[Column], Column],
    pad_token_id: int,
) -> DataFrame:
    """Build the packed sequences: ``sequence_id``, padded ``tokens``, and their pieces' ``doc_ids`` and ``offsets``.

    ``filled`` is the number of non-padding tokens. ``encode`` converts a text to token ids, and their count must match
    the length used for packing.
    """
    key_columns = _doc_key_columns()
    texts = docs.select(
        *(column.alias(name) for name, column in key_columns.items()),
        text_or_empty().alias("text"),
    )
    encoded = texts.dropDuplicates(list(key_columns)).select(
        *key_columns, encode(F.col("text")).alias("tokens")
    )
    pieces = join_attributes(
        placements.filter(F.col("length") > 0),
        encoded,
        {name: F.col(name) for name in key_columns},
    )
    piece_tokens = F.slice(
        "tokens", (F.col("start") + 1).cast("int"), F.col("length")
    ).alias("tokens")
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", piece_tokens))
    ).alias("pieces")
    sequences = pieces.groupBy("sequence_id", "capacity").agg(
        sorted_pieces, F.sum("length").alias("filled")
    )
    padding = F.array_repeat(
        F.lit(pad_token_id), (F.col("capacity") - F.col("filled")).cast("int")
    )
    return sequences.select(
        "sequence_id",
        F.concat(F.flatten("pieces.tokens"), padding).alias("tokens"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
        "filled",
    )
