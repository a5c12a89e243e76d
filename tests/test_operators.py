"""Validate the skew-safe operators against brute-force results, with a third of the rows on one hot key."""

from __future__ import annotations

import re
from collections import Counter
from fractions import Fraction
from itertools import pairwise
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoptrail.analytics import similarity
from shoptrail.functions.times import round_down
from shoptrail.operators import fixed_point, ordered, ranking
from shoptrail.operators.components import connected_components
from shoptrail.operators.fixed_point import solve_fixed_point
from shoptrail.operators.incremental import get_new_rows, day_partition_filter
from shoptrail.operators.joins import PAIRS_PER_TASK, join_lookup, join_salted
from tests.support import assert_same_rows, make_df, rows

SCHEMA = "key string, time bigint, value bigint"


def skewed_rows(seed: int, count: int = 600) -> list[tuple]:
    """Generate rows with one hot key, distinct times around zero and tied values."""
    rng = Random(seed)
    keys = ["hot"] * 10 + [f"k{i}" for i in range(20)]
    return [
        (rng.choice(keys), time, rng.randrange(-5, 9))
        for time in rng.sample(range(-900, 900), count)
    ]


def test_running_totals_carry_across_time_buckets(spark):
    data = skewed_rows(1)
    actual = ordered.with_running_aggregates(
        make_df(spark, SCHEMA, data),
        ["key"],
        ["time"],
        round_down("time", 50),
        {"value": F.sum},
    )
    assert_same_rows(
        actual,
        [
            (key, time, sum(v for k, t, v in data if k == key and t <= time))
            for key, time, _ in data
        ],
    )


def test_aggregate_as_of_includes_events_at_or_before_probe_time(spark):
    events = skewed_rows(2) * 2
    probes = [row[:2] for row in skewed_rows(3, 200) + events[:50]] + [("unknown", 0)]
    probes_df = make_df(spark, "key string, time bigint", probes)
    actual = ordered.aggregate_as_of(
        probes_df, make_df(spark, SCHEMA, events), ["key"], "time", 50, {"value": F.sum}
    )
    as_of_values = [
        [v for k, t, v in events if k == key and t <= time] for key, time in probes
    ]
    assert_same_rows(
        actual,
        [
            (*probe, sum(values) if values else None)
            for probe, values in zip(probes, as_of_values, strict=True)
        ],
    )


def test_with_next_returns_next_row_per_key(spark):
    data = sorted(row[:2] for row in skewed_rows(4) + skewed_rows(4, 100))
    actual = ordered.with_next(
        make_df(spark, "key string, time bigint", data),
        ["key"],
        ["time"],
        round_down("time", 50),
    )
    expected = [
        (*row, next_row[1] if next_row[0] == row[0] else None)
        for row, next_row in pairwise([*data, (None, None)])
    ]
    assert_same_rows(actual.select("key", "time", "next.time"), expected)


def test_rank_stats_match_dense_ranks_per_key(spark):
    data = skewed_rows(5)
    expected = []
    for key, time, value in data:
        group_values = [v for k, _, v in data if k == key]
        higher_values = [v for v in group_values if v > value]
        expected.append(
            (
                key,
                time,
                value,
                len(set(higher_values)) + 1,
                len(higher_values),
                len(group_values),
            )
        )
    assert_same_rows(
        ranking.with_rank_stats(
            make_df(spark, SCHEMA, data), {"most": -F.col("value")}, ["key"]
        ),
        expected,
    )


def test_bucketed_dense_ranks_match_global_sort(spark):
    data = skewed_rows(6) + skewed_rows(7)
    rank_by_time = {
        time: rank for rank, time in enumerate(sorted({row[1] for row in data}), 1)
    }
    assert_same_rows(
        ranking.dense_ranks(make_df(spark, SCHEMA, data), "time", width=64),
        rank_by_time.items(),
    )
    descending_ranks = ranking.dense_ranks(
        make_df(spark, SCHEMA, data), "time", descending=True, width=64
    )
    assert_same_rows(
        descending_ranks,
        [(time, len(rank_by_time) + 1 - rank) for time, rank in rank_by_time.items()],
    )


def test_positions_are_consecutive_per_key_and_ordered_by_value(spark):
    data = skewed_rows(8)
    actual = rows(
        ranking.with_position(
            make_df(spark, SCHEMA, data), ["key"], F.col("value"), "time"
        )
    )
    for key, group_size in Counter(row[0] for row in data).items():
        positions, values = zip(
            *sorted((position, value) for k, _, value, position in actual if k == key),
            strict=True,
        )
        assert list(positions) == list(range(1, group_size + 1))
        assert list(values) == sorted(values)


def test_top_n_global_and_per_key(spark):
    data = skewed_rows(9)
    order_by = [F.desc("value"), "time"]
    sorted_rows = sorted(data, key=lambda row: (-row[2], row[1]))
    assert_same_rows(
        ranking.top_n(make_df(spark, SCHEMA, data), order_by, 3),
        [(n + 1, *sorted_rows[n]) for n in range(3)],
    )
    top_per_key = ranking.top_n(make_df(spark, SCHEMA, data), order_by, 1, ["key"])
    assert_same_rows(
        top_per_key,
        {
            key: (key, 1, time, value) for key, time, value in reversed(sorted_rows)
        }.values(),
    )


def test_lookup_join_does_not_match_null_keys(spark):
    left = make_df(spark, "key string", [("a",), (None,)])
    right = make_df(spark, "key string, n int", [("a", 1), (None, 2)])
    assert_same_rows(
        join_lookup(left, right, ["key"], "left"), [("a", 1), (None, None)]
    )


def test_lookup_join_between_aggregations_splits_hot_key(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k"
    )
    session.conf.set("spark.sql.shuffle.partitions", "32")

    events = session.range(90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS value"
    )
    joined = join_lookup(events, events.groupBy("key").count(), ["key"]).withColumn(
        "task", F.spark_partition_id()
    )
    tasks_per_key = joined.groupBy("key").agg(
        F.size(F.collect_set("task")), F.max("value"), F.max("count")
    )
    assert (
        next(num_tasks for key, num_tasks, *_ in rows(tasks_per_key) if key == 0) >= 4
    )


def test_salted_join_distributes_hot_key_and_emits_each_pair_once(spark):
    left = spark.range(200).select(F.lit("hot").alias("key"), F.col("id").alias("a"))
    right = spark.range(3).select(F.lit("hot").alias("key"), F.col("id").alias("b"))
    actual = rows(
        join_salted(left, right, "key", F.lit(20 * PAIRS_PER_TASK)).select(
            "a", "b", F.spark_partition_id()
        )
    )
    assert_same_rows(
        [row[:2] for row in actual], [(a, b) for a in range(200) for b in range(3)]
    )
    assert max(Counter(row[2] for row in actual).values()) < len(actual) / 2


def test_get_new_rows_excludes_existing_keys(spark):
    assert_same_rows(
        get_new_rows(spark.range(95, 103), spark.range(100), ["id"]),
        [(100,), (101,), (102,)],
    )


def test_day_partition_filter_handles_many_or_no_affected_days(spark):
    all_days = spark.range(-2_500, 2_500).select(
        F.date_from_unix_date(F.col("id").cast("int")).alias("day")
    )
    affected_days = all_days.filter(F.unix_date("day") % 2 == 0)
    assert_same_rows(
        all_days.filter(day_partition_filter(affected_days)), affected_days
    )
    assert all_days.filter(day_partition_filter(affected_days.limit(0))).isEmpty()


def test_prefix_join_scales_linearly_despite_popular_items(spark):
    def count_joined_rows(num_users: int) -> int:
        items = spark.range(10 * num_users).selectExpr(
            "id div 10 AS user_id", "if(id % 10 < 5, id % 10, id) AS item_id"
        )
        return similarity._join_on_prefix_items(
            similarity._build_ordered_item_sets(items, 10), Fraction(1, 2)
        ).count()

    assert (count_joined_rows(1_000), count_joined_rows(4_000)) == (4_000, 16_000)


def test_connected_components_separates_long_chain_and_star(spark):
    chain = [f"c{i:03d}" for i in range(300)]
    star = [f"s{i}" for i in range(100)]
    edges = [
        *pairwise(chain),
        *((star[0], leaf) for leaf in star[1:]),
        ("x", "y"),
        ("y", "x"),
    ]
    nodes_by_component = {}
    for node, component in rows(
        connected_components(make_df(spark, "a string, b string", edges))
    ):
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == [
        chain,
        sorted(star),
        ["x", "y"],
    ]


def test_fixed_point_converges_on_weakly_damped_cycle(spark):
    size = 60
    edges = [(node, (node + 1) % size, 0.995) for node in range(size)] + [
        (size, size + 1, 0.5)
    ]
    constants = [(node, 1.0 if node == 0 else 0.0) for node in range(size + 2)]
    actual = solve_fixed_point(
        make_df(spark, "source int, target int, weight double", edges),
        make_df(spark, "node int, constant double", constants),
        tolerance=1e-7,
    )
    expected = 0.995 ** np.arange(size) / (1 - 0.995**size)
    assert [value for _, value in sorted(rows(actual))] == [
        *(pytest.approx(x, rel=1e-4) for x in expected),
        0,
        0,
    ]


def test_fixed_point_converges_without_broadcasting_vector(
    spark, without_broadcasts, monkeypatch
):
    monkeypatch.setattr(fixed_point, "_TERMS_PER_LANE", 1)
    actual = solve_fixed_point(
        make_df(
            spark,
            "source string, target string, weight double",
            [("a", "b", 0.5), ("b", "a", 0.5)],
        ),
        make_df(spark, "node string, constant double", [("a", 3.0), ("b", 0.0)]),
        tolerance=1e-7,
    )
    assert dict(rows(actual)) == pytest.approx({"a": 4, "b": 2})


def test_fixed_point_converges_on_weakly_damped_dense_graph(spark):
    rng, size = np.random.default_rng(0), 150
    block_ids = np.arange(size) % 3
    weights = rng.random((size, size)) * np.where(
        block_ids[:, None] == block_ids, 1, 1e-3
    )
    weights *= (1 - 5e-4 * (1 + block_ids[:, None])) / weights.sum(1, keepdims=True)
    constants = rng.random(size) * (block_ids == 0)
    edges = [
        (source, target, weight) for (target, source), weight in np.ndenumerate(weights)
    ]
    actual = solve_fixed_point(
        make_df(spark, "source int, target int, weight double", edges),
        make_df(spark, "node int, constant double", enumerate(constants)),
        tolerance=2e-7,
        max_steps=160,
    )
    expected = np.linalg.solve(np.eye(size) - weights, constants)
    assert [value for _, value in sorted(rows(actual))] == pytest.approx(
        expected, rel=1e-3
    )


def test_iteration_shuffles_vector_but_not_edges(spark, without_broadcasts, capsys):
    vector = spark.range(50).selectExpr("id AS source", "1d AS value")
    edges = spark.range(500).selectExpr(
        "id % 50 AS source", "id div 10 AS target", "0.05d AS weight"
    )
    with fixed_point._partition_terms(
        fixed_point._build_terms(edges, vector)
    ) as partitioned_terms:
        fixed_point._iterate(partitioned_terms, vector).explain("formatted")
    shuffle_inputs = re.findall(
        r"Exchange\nInput \[\d+\]: (.*)\nArguments: .*lane.*ENSURE",
        capsys.readouterr().out,
    )
    assert shuffle_inputs and not any("weight" in columns for columns in shuffle_inputs)
