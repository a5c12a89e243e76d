"""Solve ``x = constant + A x`` over a sparse graph, the equation behind random-walk scores.

The graph and vector stay distributed: each iteration step is a join and a grouped sum. Plain iteration needs about
eighty steps on browsing data. To reduce that to about twenty, the iterates are materialized every few steps and
combined with the weights that minimize their residual (reduced rank extrapolation; Sidi, 2017). Only the few dozen
sums needed for those weights are collected to the driver. The same method is used for all input sizes.

Internally, a linear system is a DataFrame of *terms* over numeric node ids: a ``source, target, weight`` row for
each edge, and a self-loop row for each node that holds its ``constant``. A vector is a ``source, value`` DataFrame.
During iteration it is packed into arrays of values, one per block of nodes, so the shuffle size of a step scales
with the number of nodes rather than edges.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from math import isqrt
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.operators.joins import join_lookup
from shoptrail.session import cached
from shoptrail.sources.scratch import materialize

_STEPS = 8
_ITERATES = [f"x{step}" for step in range(_STEPS + 1)]
# Extrapolation has stalled if its squared residual exceeds this fraction of the first step's squared change.
_STALLED = 0.01
# Substitute the equations of a node's sources into its own only if that yields at most this many terms.
_SHORTCUT_TERMS = 64
# Minimum number of terms that justifies an additional partition.
_TERMS_PER_LANE = 100_000
_NODES_PER_BLOCK = 512


def _base_node_id(node: Column) -> Column:
    return F.shiftleft(F.hash(node).cast("bigint"), 32)


def _assign_node_ids(
    edges: DataFrame, constants: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the edges with numeric node ids, and the constants with each node's unique id in ``number``.

    An id is the node's hash followed by its index among the nodes with that hash. Only the few colliding nodes with a
    nonzero index need a lookup, which avoids shuffling the edges once per endpoint.
    """
    hashed = constants.select(
        "node", "constant", "scale", _base_node_id(F.col("node")).alias("number")
    )
    ranked = hashed.withColumn(
        "place", F.row_number().over(Window.partitionBy("number").orderBy("node")) - 1
    )
    nodes = materialize(ranked.withColumn("number", F.col("number") + F.col("place")))
    collisions = materialize(nodes.filter(F.col("place") > 0).select("node", "number"))
    edges = edges.select("source", "target", "weight").dropna(
        subset=["source", "target"]
    )
    for col in ("source", "target"):
        node_id = F.coalesce(
            "number", _base_node_id(F.col(col).cast(nodes.schema["node"].dataType))
        )
        edges = (
            join_lookup(edges, collisions.toDF(col, "number"), [col], "left")
            .withColumn(col, node_id)
            .drop("number")
        )
    return edges, nodes.drop("place")


def _build_terms(edges: DataFrame, constants: DataFrame) -> DataFrame:
    self_loops = constants.toDF("source", "constant").withColumn(
        "target", F.col("source")
    )
    return materialize(
        edges.select("source", "target", "weight").unionByName(
            self_loops, allowMissingColumns=True
        )
    )


@dataclass(frozen=True)
class _BlockGrid:
    """2D partitioning scheme for the terms.

    Nodes are hashed into ``lanes`` of ``blocks`` blocks each, and blocks are assigned round-robin to ``bands``.
    A *tile* is one partition: the terms whose source is in one band and whose target is in one lane.
    """

    bands: int
    lanes: int
    blocks: int

    def home(self, node: str) -> dict[str, Column]:
        """Return the ``lane`` and ``block`` expressions for a node column."""
        sizes = {"lane": self.lanes, "block": self.blocks}
        return {
            name: F.pmod(F.xxhash64(node, F.lit(name)), F.lit(size)).cast("int")
            for name, size in sizes.items()
        }

    def dealt(
        self, rows: DataFrame, block: Column | None = None, lane: Column | None = None
    ) -> DataFrame:
        """Repartition rows by the ``tile`` for a source ``block`` and a target ``lane``.

        If only one of the two is given, each row is replicated to every matching tile.
        """
        band = (
            F.explode(F.lit(list(range(self.bands))))
            if block is None
            else block % self.bands
        )
        lane = F.explode(F.lit(list(range(self.lanes)))) if lane is None else lane
        assigned = rows.withColumn("_band", band).withColumn("_lane", lane)
        tiled = assigned.select(
            (F.col("_band") * self.lanes + F.col("_lane")).alias("tile"), *rows.columns
        )
        # A sort-merge join stays within the partition and reuses the existing sort order of the terms.
        return tiled.repartitionById(self.bands * self.lanes, "tile").hint("merge")


@contextmanager
def _partition_terms(
    terms: DataFrame, scales: DataFrame | None = None
) -> Iterator[tuple[_BlockGrid, DataFrame]]:
    """Yield a grid and the cached terms, partitioned and sorted once so that each step shuffles only the vector.

    Each term gets the lane, block and ``slot`` of both endpoints, and its weight is multiplied by the source ``scale``.
    There is at most one tile per core, because a step shuffles one value per node for every band and every lane.
    """
    term_count, node_count = terms.select(F.count("*"), F.count("constant")).first()
    # Use at least two partitions, because Spark would reshuffle a single partition for every join.
    num_tiles = max(
        2,
        min(
            terms.sparkSession.sparkContext.defaultParallelism,
            term_count // _TERMS_PER_LANE,
        ),
    )
    num_bands = isqrt(num_tiles)
    grid = _BlockGrid(
        num_bands,
        num_tiles // num_bands,
        num_bands * (node_count // (num_tiles * _NODES_PER_BLOCK) + 1),
    )

    if scales is None:
        scales = terms.filter(F.col("constant").isNotNull()).select(
            "source", F.lit(1.0).alias("scale")
        )
    slot = (
        F.row_number().over(Window.partitionBy("lane", "block").orderBy("source")) - 1
    )
    sources = scales.withColumns(grid.home("source")).withColumn("slot", slot)
    targets = sources.select("source", "lane", "block", "slot").toDF(
        "target", "to_lane", "to_block", "to_slot"
    )
    tiled = (
        grid.dealt(terms, grid.home("source")["block"], grid.home("target")["lane"])
        # Pad targets that have no term in a tile with a null term, so the tile's partial sums form dense blocks.
        .join(grid.dealt(targets, lane=F.col("to_lane")), ["tile", "target"], "right")
        .withColumns(grid.home("source"))
        .join(
            grid.dealt(sources, block=F.col("block")),
            ["tile", "lane", "block", "source"],
            "left",
        )
        .withColumn("weight", F.col("weight") * F.col("scale"))
        .drop("scale")
    )
    with cached(tiled):
        tiled.count()
        yield grid, tiled


def _collect_sorted(column: str, by: str) -> Column:
    """Aggregate a group's values into an array sorted by the ``by`` column."""
    return F.sort_array(
        F.collect_list(F.named_struct(F.lit("by"), by, F.lit("value"), column))
    )["value"]


def _step(grid: _BlockGrid, tiled: DataFrame, packed: DataFrame) -> DataFrame:
    """Apply one iteration step. The input and output vectors are packed as ``lane, block, values`` rows."""
    weighted_sum = F.sum(
        F.coalesce("constant", F.col("weight") * F.get("values", "slot"), F.lit(0.0))
    )
    zeros = F.array_repeat(F.lit(0.0), F.size(F.col("parts")[0]))
    total = F.aggregate(
        "parts", zeros, lambda acc, part: F.zip_with(acc, part, lambda a, b: a + b)
    )
    return (
        tiled.join(
            grid.dealt(packed, block=F.col("block")), ["tile", "lane", "block"], "left"
        )
        .groupBy("tile", "to_lane", "to_block", "to_slot")
        .agg(weighted_sum.alias("inflow"))
        .groupBy(
            "tile", F.col("to_lane").alias("lane"), F.col("to_block").alias("block")
        )
        .agg(_collect_sorted("inflow", by="to_slot").alias("part"))
        .groupBy("lane", "block")
        .agg(F.collect_list("part").alias("parts"))
        .select("lane", "block", total.alias("values"))
    )


def _iterate(
    partitioned_terms: tuple[_BlockGrid, DataFrame], start: DataFrame
) -> DataFrame:
    """Run ``_STEPS`` steps and return each ``source`` with all its iterates, joined only after the last step."""
    grid, tiled = partitioned_terms
    blocks = start.withColumns(grid.home("source")).groupBy("lane", "block")
    initial = materialize(
        blocks.agg(
            *(
                _collect_sorted(name, by="source").alias(name)
                for name in ("source", "value")
            )
        )
    )
    iterates = initial.withColumnRenamed("value", _ITERATES[0])
    packed = initial.select("lane", "block", F.col("value").alias("values"))
    for name in _ITERATES[1:]:
        packed = _step(grid, tiled, packed)
        if name != _ITERATES[-1]:
            packed = materialize(packed)
        iterates = iterates.join(
            packed.withColumnRenamed("values", name).hint("merge"), ["lane", "block"]
        )
    return iterates.select(F.inline(F.arrays_zip("source", *_ITERATES)))


def _relative_changes(iterates: DataFrame) -> DataFrame:
    """Return each step's change relative to the node's largest iterate, so small and large values count equally."""
    max_value = F.greatest(*_ITERATES)
    changes = [
        ((F.col(new) - F.col(old)) / max_value).alias(new)
        for old, new in pairwise(_ITERATES)
    ]
    return iterates.filter(max_value > 0).select(*changes)


def _inner_products(changes: DataFrame) -> np.ndarray:
    """Compute the Gram matrix: the inner product of each pair of columns over all nodes."""
    names = changes.columns
    upper = np.triu_indices(len(changes.columns))
    sums = [
        f"coalesce(sum({names[row]} * {names[column]}), 0)"
        for row, column in zip(*upper, strict=True)
    ]
    gram = np.zeros((len(names), len(names)))
    gram[upper] = gram.T[upper] = list(changes.selectExpr(*sums).first())
    return gram


def _extrapolate_iterates(changes: DataFrame) -> tuple[Column, bool]:
    """Return the weighted mean of the iterates that minimizes the residual, and whether convergence has stalled."""
    gram = _inner_products(changes)
    norms = np.sqrt(gram.diagonal())
    if not norms.all():
        return F.col(_ITERATES[-1]), False
    cosines = gram / np.outer(norms, norms) + 1e-13 * np.eye(_STEPS)
    weights = np.linalg.solve(cosines, 1 / norms) / norms
    weights /= weights.sum()
    estimate = reduce(
        add,
        (
            F.col(name) * float(weight)
            for name, weight in zip(changes.columns, weights, strict=True)
        ),
    )
    return estimate, weights @ gram @ weights > _STALLED * gram[0, 0]


def _with_shortcuts(terms: DataFrame) -> DataFrame:
    """Return an equivalent system in which nodes in sparse parts of the graph advance two hops per step.

    Long chains and cycles, such as those from crawler traffic, stall extrapolation but are halved by each call. Nodes
    are selected by their local neighborhood, so the system gains at most ``_SHORTCUT_TERMS`` terms per node.
    """
    is_edge = F.col("constant").isNull()
    edges = terms.filter(is_edge)
    term_counts = terms.groupBy(F.col("target").alias("source")).count()
    path_counts = (
        join_lookup(edges, term_counts, ["source"])
        .groupBy("target")
        .agg(F.sum("count").alias("paths"))
    )
    sparse = materialize(
        path_counts.filter(F.col("paths") <= _SHORTCUT_TERMS).select("target")
    )

    last_hops = join_lookup(edges, sparse, ["target"], "left_semi").select(
        "source", "target", "weight"
    )
    paths = join_lookup(
        last_hops.toDF("via", "to", "share"),
        terms.withColumnRenamed("target", "via"),
        ["via"],
    )
    two_hop = paths.selectExpr(
        "source",
        "to AS target",
        "weight * share AS weight",
        "constant * share AS constant",
    )
    system = two_hop.unionByName(
        join_lookup(edges, sparse, ["target"], "left_anti")
    ).unionByName(terms.filter(~is_edge))
    return _build_terms(
        system.filter(is_edge)
        .groupBy("source", "target")
        .agg(F.sum("weight").alias("weight")),
        system.filter(~is_edge).groupBy("target").agg(F.sum("constant")),
    )


def solve_fixed_point(
    edges: DataFrame, constants: DataFrame, tolerance: float, max_steps: int = 4_000
) -> DataFrame:
    """Return ``node, value`` rows where each value is the node's constant plus the weighted sum of its in-neighbors.

    ``edges`` has ``source, target, weight`` and ``constants`` has ``node, constant`` for every node; all
    numbers must be non-negative. The iteration converges when a step would change no value by more than
    the relative ``tolerance``. A node that is unreachable from any positive constant gets exactly 0.

    If ``constants`` has a ``scale`` column, it multiplies the weights of the node's outgoing edges. This
    normalizes counts to proportions without shuffling the edges.
    """
    if "scale" not in constants.columns:
        constants = constants.withColumn("scale", F.lit(1.0))
    edges, nodes = _assign_node_ids(edges, constants)
    vector = nodes.select("number", "constant").toDF("source", "value")
    scales = nodes.select("number", "scale").toDF("source", "scale")
    terms, steps = _build_terms(edges, vector), 0

    while steps < max_steps:
        with _partition_terms(terms, scales) as (grid, tiled):
            stalled = False
            while not stalled and steps < max_steps:
                iterates, steps = (
                    materialize(_iterate((grid, tiled), vector)),
                    steps + _STEPS,
                )
                changes = _relative_changes(iterates)
                estimate, stalled = _extrapolate_iterates(changes)
                vector = iterates.select(
                    "source", F.greatest(estimate, F.lit(0.0)).alias("value")
                )
                if changes.filter(F.abs(estimate) > tolerance).isEmpty():
                    return nodes.join(
                        vector.withColumnRenamed("source", "number"), "number"
                    ).select("node", "value")
            terms = materialize(
                tiled.filter(F.col("source").isNotNull()).select(*terms.columns)
            )
        terms, scales = _with_shortcuts(terms), None
    raise RuntimeError(f"the values did not settle within {max_steps} steps")
