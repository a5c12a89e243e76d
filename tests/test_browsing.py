"""Tests for the shuffle size of the browsing analyses and the correctness of their shuffle optimizations."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable
from itertools import pairwise
from pathlib import Path
from random import Random

import numpy as np
import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from shoptrail.analytics import browsing
from shoptrail.domain import SESSION_GAP
from shoptrail.operators import fixed_point
from shoptrail.operators.fixed_point import solve_fixed_point
from tests.support import assert_same_rows, make_df, rows


def shuffled_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the total size of the shuffle files an action leaves on disk. Spark may delete them at any time."""
    local_dirs = list(
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir).glob("*/shuffle_*.data")
        }

    existing_files = list_shuffle_files()
    action()
    return sum(
        spark._jvm.java.io.File(str(path)).length()
        for path in list_shuffle_files() - existing_files
    )


def test_iteration_shuffles_under_one_byte_per_edge_on_dense_graph(spark):
    session = spark.newSession()
    node_count = 2_000
    edge_count = 400_000
    session.conf.set("spark.sql.shuffle.partitions", "64")
    vector_df = session.range(node_count).selectExpr("id AS source", "1d AS value")
    edges_df = session.range(edge_count).selectExpr(
        f"id % {node_count} AS source",
        f"pmod(xxhash64(id), {node_count}) AS target",
        "rand(1) / 200 AS weight",
    )
    with fixed_point._partition_terms(
        fixed_point._build_terms(edges_df, vector_df)
    ) as partitioned_terms:
        shuffle_size = shuffled_bytes(
            session, lambda: rows(fixed_point._iterate(partitioned_terms, vector_df))
        )
    assert shuffle_size < edge_count * fixed_point._STEPS


def test_views_are_sorted_with_one_shuffle(spark):
    view_count, id_length = 30_000, 128
    views_df = spark.range(view_count).selectExpr(
        "id % 100 AS user_id",
        "sha2(string(id), 512) AS item_id",
        "'pv' AS behavior_type",
        "id AS behavior_timestamp",
    )
    # Each item ID is shuffled once for the sort, then as both source and target when transitions are counted.
    assert (
        shuffled_bytes(spark, lambda: rows(browsing.count_item_transitions(views_df)))
        < 4 * id_length * view_count
    )


def test_deduplicates_views_for_skewed_and_regular_users(spark, monkeypatch):
    monkeypatch.setattr(browsing, "_ROWS_PER_SORT", 100)
    rng = Random(1)
    users = ["busy"] * 10 + [f"u{i}" for i in range(20)]
    views = [
        (rng.choice(users), 600 * rng.randrange(40), rng.choice("abcde"))
        for _ in range(600)
    ]
    views += views[:100] * 2
    expected = Counter(
        (
            item,
            (
                next_view[2]
                if next_view[0] == user and next_view[1] - ts <= SESSION_GAP
                else None
            ),
        )
        for (user, ts, item), next_view in pairwise(
            [*sorted(set(views)), (None, None, None)]
        )
    )
    views_df = make_df(
        spark, "user_id string, behavior_timestamp int, item_id string", views
    )
    result_df = browsing.count_item_transitions(
        views_df.withColumn("behavior_type", F.lit("pv"))
    )
    assert_same_rows(
        result_df, [(*transition, count) for transition, count in expected.items()]
    )


def test_hash_collisions_do_not_merge_nodes(spark):
    names_df = spark.range(300_000).selectExpr("md5(string(id)) AS name")
    collisions_df = (
        names_df.groupBy(F.hash("name"))
        .agg(F.min("name").alias("a"), F.max("name").alias("b"))
        .filter("a != b")
    )
    _, a, b = collisions_df.first()
    result_df = solve_fixed_point(
        make_df(
            spark,
            "source string, target string, weight double",
            [(a, b, 0.5), (b, a, 0.5)],
        ),
        make_df(spark, "node string, constant double", [(a, 3.0), (b, 0.0)]),
        tolerance=1e-7,
    )
    assert dict(rows(result_df)) == pytest.approx({a: 4, b: 2})


def test_scale_factors_apply_once_on_cycle_spanning_multiple_tiles_and_blocks(
    spark, monkeypatch
):
    monkeypatch.setattr(fixed_point, "_TERMS_PER_LANE", 1)
    monkeypatch.setattr(fixed_point, "_NODES_PER_BLOCK", 1)
    node_count = 14
    edges = [(node, (node + 1) % node_count, node + 1.0) for node in range(node_count)]
    constants = [
        (node, float(node == 0), 0.99 / (node + 1)) for node in range(node_count)
    ]
    result_df = solve_fixed_point(
        make_df(spark, "source int, target int, weight double", edges),
        make_df(spark, "node bigint, constant double, scale double", constants),
        tolerance=1e-7,
    )
    expected = 0.99 ** np.arange(node_count) / (1 - 0.99**node_count)
    assert [value for _, value in sorted(rows(result_df))] == pytest.approx(
        expected, rel=1e-4
    )
