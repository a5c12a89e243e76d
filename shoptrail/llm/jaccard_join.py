"""An exact n-gram Jaccard self-join in metric space.

1. Deduplicate identical shingle sets into one node, and prune nodes that cannot match (``shingles.filter_candidates``).
2. Partition the remaining nodes into regions around pivot documents (``shingles.assign_initial_regions``).
3. Split any region too large for a task into the Voronoi regions of new pivots. Replicate documents across a boundary
   unless the triangle inequality rules out a match on the other side. Repeat until every region fits.
4. Join each region within a task, using the same recursion (``voronoi.JaccardSpace.links``).

Pivots cannot split a large cluster of near-duplicates. The splitting pass therefore also finds the cluster's core, the
documents connected to one anchor node, which need no further comparison with each other.

No step drops a matching pair, and no task holds more than a bounded region.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.llm.frames import (
    join_attributes,
    join_attributes_by_size,
    apply_text_udf,
    text_or_empty,
)
from shoptrail.llm.shingles import (
    SimilarityConfig,
    assign_initial_regions,
    filter_candidates,
)
from shoptrail.llm.voronoi import MAX_SPLIT_COST_RATIO, JaccardSpace
from shoptrail.operators.components import connected_components
from shoptrail.operators.joins import join_lookup
from shoptrail.sources.scratch import materialize

_EDGE_SCHEMA = pa.schema({"a": pa.int64(), "b": pa.int64(), "similarity": pa.float64()})
_MEMBER_COLUMNS = ("region", "node", "size")
# A set uses one unit of region capacity, plus one more per this many shingles.
_SHINGLES_PER_UNIT = 4_000


def _doc_key_columns() -> dict[str, Column]:
    return {"doc_id": F.col("doc_id"), "text_hash": F.xxhash64(text_or_empty())}


def _build_space(block: pa.Table, similarity: SimilarityConfig) -> JaccardSpace:
    return JaccardSpace(
        block["shingles"].combine_chunks().flatten().to_numpy(),
        block["size"].to_numpy(),
        similarity,
    )


@dataclass(frozen=True)
class _RegionJoin:
    """Finds similarity edges within regions of ``sets``. If ``spanning``, only connectivity must be preserved."""

    sets: DataFrame
    similarity: SimilarityConfig
    capacity: int
    spanning: bool

    def links(self, members: DataFrame) -> DataFrame:
        """Return ``a, b, similarity`` edges, possibly with duplicates, for ``region, node, size`` member rows."""
        leaves, core_edges = [], []
        while True:
            members = materialize(members)
            regions = materialize(self._worth_joining(members))
            small_regions = regions.filter(F.col("blocks") <= 2)
            oversized_regions = regions.filter(F.col("blocks") > 2)
            leaves.append(
                join_lookup(members, small_regions, ["region"], "left_semi").withColumn(
                    "core", F.lit(False)
                )
            )
            if oversized_regions.isEmpty():
                break
            assignments = materialize(
                self._place(join_lookup(members, oversized_regions, ["region"]))
            )
            core_edges.append(
                assignments.filter("core").select("anchor", "node", F.lit(None))
            )
            plans = materialize(self._plans(assignments))
            leaves.append(
                self._tiles(
                    join_lookup(assignments, plans.filter(~F.col("splits")), ["region"])
                )
            )
            if plans.filter("splits").isEmpty():
                break
            cells = join_lookup(
                assignments, plans.filter("splits"), ["region"]
            ).withColumn("cell", F.explode("cells"))
            members = cells.withColumn("region", F.xxhash64("region", "cell")).select(
                *_MEMBER_COLUMNS
            )
        return reduce(
            DataFrame.union,
            core_edges,
            self._join_leaves(reduce(DataFrame.unionByName, leaves)),
        )

    @property
    def _load(self) -> Column:
        return F.least(1 + F.col("size") / _SHINGLES_PER_UNIT, F.lit(self.capacity / 4))

    def _blocks(self, load: Column) -> Column:
        """Return the number of blocks to split a load into so that any two fit in one task."""
        return F.ceil(2 * load / self.capacity)

    def _worth_joining(self, members: DataFrame) -> DataFrame:
        """Return regions with at least two members, deduplicated by membership, with their number of ``blocks``."""
        fingerprint = F.struct(
            F.count("*").alias("count"), F.min("node"), F.bit_xor(F.xxhash64("node"))
        ).alias("roster")
        regions = members.groupBy("region").agg(
            fingerprint, self._blocks(F.sum(self._load)).alias("blocks")
        )
        by_fingerprint = regions.filter(F.col("roster.count") > 1).groupBy("roster")
        return by_fingerprint.agg(
            F.min("region").alias("region"), F.max("blocks").alias("blocks")
        ).drop("roster")

    def _with_shingles(self, members: DataFrame) -> DataFrame:
        return join_attributes_by_size(self.sets, members, {"node": F.col("node")})

    def _place(self, members: DataFrame) -> DataFrame:
        """Add Voronoi ``cells`` to members of oversized regions, and flag those connected to ``anchor`` as ``core``.

        Each region is hash-partitioned into blocks. The first block supplies the pivots and is replicated to the rest.
        """
        similarity = self.similarity
        spanning = self.spanning

        def assign_cells(block: pa.Table) -> pa.Table:
            block = block.sort_by("node")
            space = _build_space(block, similarity)
            sample_mask = block["home"].to_numpy() == 0
            anchor, core = space.core(sample_mask & spanning)
            new_columns = {
                "cells": space.cells(sample_mask),
                "anchor": pa.repeat(block["node"][anchor], len(block)),
                "core": core,
            }
            is_primary = block["home"].to_numpy() == block["block"].to_numpy()
            return pa.table(
                {name: block[name] for name in _MEMBER_COLUMNS} | new_columns
            ).filter(is_primary)

        primary_block = F.pmod(F.xxhash64("node", "region"), F.col("blocks"))
        target_blocks = F.sequence(
            primary_block,
            F.when(primary_block == 0, F.col("blocks") - 1).otherwise(primary_block),
        )
        blocks = self._with_shingles(
            members.select(
                *_MEMBER_COLUMNS,
                primary_block.alias("home"),
                F.explode(target_blocks).alias("block"),
            )
        )
        schema = "region bigint, node bigint, size bigint, cells array<bigint>, anchor bigint, core boolean"
        return blocks.groupBy("region", "block").applyInArrow(assign_cells, schema)

    def _plans(self, assignments: DataFrame) -> DataFrame:
        """For each region with pairs left to compare, return whether splitting prunes enough, and fallback block counts."""
        core = F.col("core").cast("int")
        loads = F.sum(self._load * (1 - core)).alias("loose"), F.sum(
            self._load * core
        ).alias("tied")
        comparison_cost = F.col("loose") * (F.col("loose") + F.col("tied"))
        cells = (
            assignments.withColumn("cell", F.explode("cells"))
            .groupBy("region", "cell")
            .agg(*loads)
        )
        split_costs = cells.groupBy("region").agg(F.sum(comparison_cost).alias("left"))
        regions = (
            assignments.groupBy("region")
            .agg(*loads)
            .filter(F.col("loose") > 0)
            .join(split_costs, "region")
        )
        return regions.select(
            "region",
            (F.col("left") <= MAX_SPLIT_COST_RATIO * comparison_cost).alias("splits"),
            self._blocks(F.col("loose")).alias("loose_blocks"),
            self._blocks(F.col("tied")).alias("core_blocks"),
        )

    @staticmethod
    def _tiles(members: DataFrame) -> DataFrame:
        """Hash regions that pivots cannot split into blocks, and emit a region per block pair unless both are core."""
        non_core_blocks = F.col("loose_blocks")
        core_blocks = F.col("core_blocks")
        node_hash = F.xxhash64("node", "region")
        block = F.when(
            F.col("core"), non_core_blocks + F.pmod(node_hash, core_blocks)
        ).otherwise(F.pmod(node_hash, non_core_blocks))
        partners = F.sequence(
            F.lit(0),
            F.when(F.col("core"), non_core_blocks).otherwise(
                non_core_blocks + core_blocks
            )
            - 1,
        )
        paired = members.withColumn("block", block).withColumn(
            "partner", F.explode(partners)
        )
        tile_id = F.xxhash64(
            "region", F.least("block", "partner"), F.greatest("block", "partner")
        )
        return (
            paired.filter(F.col("block") != F.col("partner"))
            .withColumn("region", tile_id)
            .select(*_MEMBER_COLUMNS, "core")
        )

    def _join_leaves(self, members: DataFrame) -> DataFrame:
        similarity = self.similarity
        spanning = self.spanning

        def join_region(region: pa.Table) -> pa.Table:
            region = region.sort_by("node")
            nodes = region["node"].to_pylist()
            indices = np.arange(len(region))
            classes = np.where(region["core"].to_numpy(), len(region), indices)
            edges = _build_space(region, similarity).links(indices, classes, spanning)
            return pa.Table.from_pylist(
                [{"a": nodes[a], "b": nodes[b], "similarity": s} for a, b, s in edges],
                _EDGE_SCHEMA,
            )

        regions = self._with_shingles(members).groupBy("region")
        return regions.applyInArrow(
            join_region, "a bigint, b bigint, similarity double"
        )


def _run_similarity_join(
    docs: DataFrame, similarity: SimilarityConfig, capacity: int, spanning: bool
) -> tuple[DataFrame, DataFrame]:
    """Return each distinct ``doc_id, text_hash`` with its set's ``size`` and ``node``, and the edges between nodes."""
    if capacity < 4:
        raise ValueError("a region must have room for four documents")
    key_columns = _doc_key_columns()
    profile = apply_text_udf(
        similarity.profile,
        "struct<size: bigint, digest: binary, probes: array<bigint>>",
        text_or_empty(),
    )
    profiled = docs.select(
        *(column.alias(name) for name, column in key_columns.items()),
        profile.alias("profile"),
    )
    # Materialize the row ids before they are read, so that a task retry cannot change them.
    profiles = materialize(
        profiled.select(
            *key_columns, "profile.*", F.monotonically_increasing_id().alias("row")
        )
    )

    node_ids = (
        profiles.filter(F.col("size") > 0)
        .groupBy("digest")
        .agg(F.min("row").alias("node"))
    )
    doc_nodes = materialize(
        join_lookup(profiles.drop("probes"), node_ids, ["digest"], "left").drop(
            "digest"
        )
    )
    duplicate_or_empty = doc_nodes.filter(
        ~F.col("row").eqNullSafe(F.col("node"))
    ).select("row")
    deduplicated = join_attributes_by_size(
        profiles, duplicate_or_empty, {"row": F.col("row")}, "left_anti"
    ).withColumnRenamed("row", "node")

    candidates = filter_candidates(deduplicated, similarity).select(
        *key_columns, "node"
    )
    texts = join_attributes_by_size(
        docs.select("doc_id", "text"), candidates, key_columns
    ).dropDuplicates(["node"])
    shingles = apply_text_udf(similarity.shingles, "array<bigint>", text_or_empty())
    shingle_sets = materialize(texts.select("node", shingles.alias("shingles")))
    edges = _RegionJoin(shingle_sets, similarity, capacity, spanning).links(
        assign_initial_regions(shingle_sets, similarity)
    )
    return doc_nodes.drop("row").distinct(), edges.filter(F.col("a") != F.col("b"))


def _compute_components(
    docs: DataFrame, similarity: SimilarityConfig, capacity: int
) -> DataFrame:
    members, edges = _run_similarity_join(docs, similarity, capacity, spanning=True)
    labelled = join_lookup(members, connected_components(edges), ["node"], "left")
    labelled = materialize(
        labelled.withColumn("component", F.coalesce("component", "node"))
    )
    component_ids = labelled.groupBy("component").agg(F.min("doc_id").alias("smallest"))
    return join_lookup(labelled, component_ids, ["component"], "left").select(
        "doc_id",
        "text_hash",
        F.col("size").alias("n_shingles"),
        F.coalesce("smallest", "doc_id").alias("component_id"),
    )


def with_similarity_components(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    capacity: int = 256,
) -> DataFrame:
    """Add ``n_shingles`` and ``component_id``, the smallest ``doc_id`` in the row's connected component.

    A task holds about ``capacity`` documents at a time, fewer if they are long. The cost of a well-connected cluster is
    linear in its size. Only documents close to a large cluster but not connected to it are compared with all of it,
    block by block. Duplicate rows get the same result. Rows with null ids match normally, but are ignored when
    choosing the component id.
    """
    return join_attributes(
        docs, _compute_components(docs, similarity, capacity), _doc_key_columns()
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    capacity: int = 256,
) -> DataFrame:
    """Keep the document with the smallest id in each component, along with any rows in the component that share its id."""
    duplicates = _compute_components(docs, similarity, capacity).filter(
        ~F.col("doc_id").eqNullSafe(F.col("component_id"))
    )
    return join_attributes_by_size(
        docs, duplicates.select("doc_id", "text_hash"), _doc_key_columns(), "left_anti"
    )


def find_similar_pairs(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    capacity: int = 256,
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs, as ``a < b`` with their ``similarity``, and a ``doc_id, representative`` mapping.

    The mapping covers every document with at least one word. Documents with identical shingle sets are represented by
    their smallest id, and pairs are reported between representatives.
    """
    members, edges = _run_similarity_join(docs, similarity, capacity, spanning=False)
    representatives = members.groupBy("node").agg(
        F.min("doc_id").alias("representative")
    )
    doc_edges = join_lookup(
        join_lookup(edges, representatives.toDF("a", "one"), ["a"]),
        representatives.toDF("b", "other"),
        ["b"],
    )
    pairs = doc_edges.select(
        F.least("one", "other").alias("a"),
        F.greatest("one", "other").alias("b"),
        "similarity",
    )
    return pairs.distinct(), join_lookup(members, representatives, ["node"]).select(
        "doc_id", "representative"
    )
