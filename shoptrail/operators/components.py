"""Connected components by iterative graph contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.operators.joins import join_lookup
from shoptrail.sources.scratch import materialize


def _choose_merges(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the smallest hash within two hops."""
    adjacency = edges.select(
        F.stack(F.lit(2), "a", "b", "b", "a").alias("node", "neighbor")
    )
    hashes = [
        F.struct(F.xxhash64(F.lit(seed), col).alias("lot"), F.col(col).alias("id"))
        for col in adjacency.columns
    ]
    one_hop = adjacency.groupBy("neighbor").agg(F.min(F.least(*hashes)).alias("choice"))
    return (
        join_lookup(adjacency, one_hop, ["neighbor"])
        .groupBy("node")
        .agg(F.min("choice")["id"].alias("component"))
    )


def _apply_merges(df: DataFrame, column: str, merges: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with the node it was merged into, if any."""
    joined = join_lookup(df, merges.toDF(column, "_into"), [column], "left")
    return joined.withColumn(column, F.coalesce("_into", column)).drop("_into")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, component`` rows labeling the connected components of the undirected edges ``a, b``.

    Each iteration merges nodes into nearby nodes with small hashes and rewrites the edges between the merged
    nodes. The hash seed changes every iteration, so the graph shrinks by a constant factor each time, even for
    long chains (randomized contraction; Bögeholz, Brand and Todor, 2020). The label is an arbitrary
    member of the component.
    """
    merge_history: list[DataFrame] = []
    edges = materialize(edges.select("a", "b"))
    while not edges.isEmpty():
        merges = materialize(_choose_merges(edges, seed=len(merge_history)))
        merge_history.append(merges)
        contracted = _apply_merges(
            _apply_merges(edges, "a", merges), "b", merges
        ).filter(F.col("a") != F.col("b"))
        edges = materialize(
            contracted.select(
                F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
            ).distinct()
        )

    labels = edges.toDF("node", "component")
    for merges in reversed(merge_history):
        labels = _apply_merges(merges, "component", labels)
    return labels
