"""Validate approximate and ML queries against brute-force results or held-out data.

Each check is named after its query and takes the query's result rows and the data directory.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from shoptrail.plans import shopping
from shoptrail.plans import sql_parts as sql
from tests.support import assert_same_rows, to_multiset, run_duckdb, rows

_SPLIT_DAY = "'2017-12-03'"


def _is_close(estimate: int, exact: int, tolerance: float) -> bool:
    return abs(estimate - exact) <= max(tolerance, 2)


def time_to_buy_quantiles(result: list[tuple], data_dir: str) -> None:
    exact = dict(rows(run_duckdb(data_dir, shopping.SORTED_WAITS_SQL)))
    assert {row[:2] for row in result} == {
        (name, len(durations)) for name, durations in exact.items()
    }
    for name, count, *estimates in result:
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            ranks = [
                rank
                for rank, duration in enumerate(exact[name], 1)
                if duration == estimate
            ]
            assert (
                min(abs(rank - quantile * count) for rank in ranks) <= 0.005 * count + 1
            )


def daily_uv_sketch(result: list[tuple], data_dir: str) -> None:
    exact = sorted(rows(run_duckdb(data_dir, shopping.EXACT_DAILY_VISITORS_SQL)))
    for actual, expected in zip(sorted(result), exact, strict=True):
        assert actual[:2] == expected[:2]
        assert all(
            _is_close(actual[column], expected[column], 0.02 * expected[column])
            for column in (2, 3)
        )


def category_audience_overlap(result: list[tuple], data_dir: str) -> None:
    audience = {
        name: set(users)
        for name, users in rows(run_duckdb(data_dir, shopping.EXACT_AUDIENCES_SQL))
    }
    assert sorted(row[:2] for row in result) == list(combinations(sorted(audience), 2))
    for a, b, users_a, users_b, overlap in result:
        assert _is_close(users_a, len(audience[a]), 0.02 * len(audience[a]))
        assert _is_close(users_b, len(audience[b]), 0.02 * len(audience[b]))
        assert _is_close(
            overlap,
            len(audience[a] & audience[b]),
            0.02 * len(audience[a] | audience[b]),
        )
        assert 0 <= overlap <= min(users_a, users_b)


def item_browse_rank(result: list[tuple], data_dir: str) -> None:
    transitions = rows(run_duckdb(data_dir, shopping.VIEW_STEPS_SQL))
    item_index = {
        item: i for i, item in enumerate(sorted({item for item, _ in transitions}))
    }
    edges = [
        (item_index[item], item_index[next_item])
        for item, next_item in transitions
        if next_item not in (None, item)
    ]
    sources, targets = np.array(edges, int).reshape(-1, 2).T
    ranks = np.ones(len(item_index)) / max(len(item_index), 1)
    for _ in range(200):
        contributions = np.bincount(
            targets,
            0.85 * ranks[sources] / np.bincount(sources)[sources],
            len(item_index),
        )
        ranks = contributions + (1 - contributions.sum()) / max(len(item_index), 1)
    in_degrees = Counter(target for _, target in set(edges))

    assert sorted(row[0] for row in result) == list(item_index)
    for item, rank, in_links in result:
        assert rank == pytest.approx(ranks[item_index[item]], rel=5e-4)
        assert in_links == in_degrees[item_index[item]]


def category_conversion_chance(result: list[tuple], data_dir: str) -> None:
    transitions = rows(run_duckdb(data_dir, shopping.CATEGORY_STEPS_SQL))
    transition_counts = Counter(category for category, *_ in transitions)
    category_index = {category: i for i, category in enumerate(transition_counts)}
    transition_matrix = np.zeros((len(category_index), len(category_index)))
    purchase_probs = np.zeros(len(category_index))
    for category, outcome, next_category in transitions:
        if outcome == "browse":
            transition_matrix[
                category_index[category], category_index[next_category]
            ] += (1 / transition_counts[category])
        elif outcome == "purchase":
            purchase_probs[category_index[category]] += 1 / transition_counts[category]
    conversion_probs = np.linalg.solve(
        np.eye(len(category_index)) - transition_matrix, purchase_probs
    )

    assert to_multiset(row[:2] for row in result) == to_multiset(
        transition_counts.items()
    )
    for category, _, probability in result:
        exact = conversion_probs[category_index[category]]
        assert probability == (pytest.approx(exact, rel=5e-4) if exact > 1e-12 else 0)


def shopper_segments(result: list[tuple], data_dir: str) -> None:
    assert to_multiset(row[:5] for row in result) == to_multiset(
        run_duckdb(data_dir, f"WITH {sql.BATCH} FROM user_sums")
    )
    if not result:
        return
    result = sorted(result)
    points = np.log1p([row[1:5] for row in result])
    segments = np.array([row[5] for row in result])
    assert set(segments) == set(range(5))
    assert len({row[1:] for row in result}) == len({row[1:5] for row in result})

    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(5)]
    )
    sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(points)), segments]
    assert (assigned_sq_distances <= sq_distances.min(axis=1) + 1e-9).mean() >= 0.98
    activity_quintiles = np.array_split(
        points[np.argsort(points.sum(axis=1), kind="stable")], 5
    )
    assert assigned_sq_distances.sum() <= sum(
        ((group - group.mean(axis=0)) ** 2).sum() for group in activity_quintiles
    )


def _area_under_roc(scores: list[float], labels: np.ndarray) -> float:
    ranks = pd.Series(scores).rank().to_numpy()
    return (ranks[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def purchase_propensity(result: list[tuple], data_dir: str) -> None:
    expected_sql = f"""WITH {sql.CLEAN}
        SELECT user_id, count(*) FILTER (behavior_type = 'buy' AND day < {_SPLIT_DAY}),
               bool_or(behavior_type = 'buy' AND day = {_SPLIT_DAY})
        FROM clean GROUP BY 1 HAVING min(day) < {_SPLIT_DAY}"""
    assert to_multiset(row[:3] for row in result) == to_multiset(
        run_duckdb(data_dir, expected_sql)
    )
    probabilities = [row[3] for row in result]
    labels = np.array([row[2] for row in result], bool)
    assert all(0 <= probability <= 1 for probability in probabilities)
    if min(labels.sum(), (~labels).sum()) >= 50:
        assert (
            _area_under_roc(probabilities, labels)
            >= _area_under_roc([row[1] for row in result], labels) - 0.03
        )
        assert 0.5 <= np.mean(probabilities) / labels.mean() <= 2


def recommend_items(result: list[tuple], data_dir: str) -> None:
    train_items = defaultdict(set)
    holdout_items = defaultdict(set)
    recommendations = defaultdict(dict)
    interactions_sql = (
        f"WITH {sql.CLEAN} SELECT user_id, item_id, day < '2017-12-02' FROM clean"
    )
    for user, item, is_train in rows(run_duckdb(data_dir, interactions_sql)):
        (train_items if is_train else holdout_items)[user].add(item)
    for user, rank, item in result:
        recommendations[user][rank] = item
    users_per_item = Counter(item for items in train_items.values() for item in items)
    popular_items = sorted(
        users_per_item, key=lambda item: (-users_per_item[item], item)
    )

    assert recommendations.keys() <= train_items.keys()
    for user, items in train_items.items():
        expected_count = min(10, len(users_per_item) - len(items))
        assert sorted(recommendations[user]) == list(range(1, expected_count + 1))
        assert (
            len(set(recommendations[user].values()) & (users_per_item.keys() - items))
            == expected_count
        )

    eval_users = [
        user for user in train_items if holdout_items[user] - train_items[user]
    ]
    if len(eval_users) >= 200:
        hits = sum(
            bool(holdout_items[user] & set(recommendations[user].values()))
            for user in eval_users
        )
        popularity_baseline = (
            [item for item in popular_items if item not in train_items[user]][:10]
            for user in eval_users
        )
        assert hits > sum(
            bool(holdout_items[user] & set(items))
            for user, items in zip(eval_users, popularity_baseline, strict=True)
        )


def infer_category_names(result: list[tuple], data_dir: str) -> None:
    expected_sql = f"""WITH {sql.CLEAN}, {sql.NAMES}
        SELECT category_id, count(*), category_desc FROM clean LEFT JOIN names USING (category_id)
        WHERE category_desc IS NULL OR category_id LIKE '%7' GROUP BY ALL"""
    assert to_multiset(row[:3] for row in result) == to_multiset(
        run_duckdb(data_dir, expected_sql)
    )
    train_labels = run_duckdb(
        data_dir,
        f"WITH {sql.NAMES} SELECT category_desc FROM names WHERE category_id NOT LIKE '%7'",
    )
    assert {row[3:] for row in result} <= set(rows(train_labels))

    eval_pairs = [
        (label, prediction)
        for _, count, label, prediction in result
        if label and count >= 20
    ]
    if len(eval_pairs) >= 20:
        majority_baseline_errors = len(eval_pairs) - max(
            Counter(label for label, _ in eval_pairs).values()
        )
        assert (
            sum(label != prediction for label, prediction in eval_pairs)
            <= majority_baseline_errors / 2
        )


def forecast_hourly_views(result: list[tuple], data_dir: str) -> None:
    hourly_views_sql = f"""WITH {sql.NAMED}, views AS (FROM named WHERE behavior_type = 'pv')
        SELECT category_desc, hour, count(*) FILTER (day = {_SPLIT_DAY} AND hour({sql.EVENT_TIMESTAMP}) = hour),
               count(*) FILTER (day = '2017-12-02' AND hour({sql.EVENT_TIMESTAMP}) = hour)
        FROM views, range(24) AS hours(hour) GROUP BY ALL HAVING min(day) < {_SPLIT_DAY}"""
    exact = rows(run_duckdb(data_dir, hourly_views_sql))
    assert to_multiset(row[:3] for row in result) == to_multiset(
        row[:3] for row in exact
    )
    assert all(0 <= row[3] < float("inf") for row in result)
    if sum(row[2] for row in result) >= 1000:
        assert sum(abs(row[2] - row[3]) for row in result) < sum(
            abs(row[2] - row[3]) for row in exact
        )


def stream_freshness_monitor(result: list[tuple], data_dir: str) -> None:
    times_by_partition = defaultdict(dict)
    messages = run_duckdb(
        data_dir, "SELECT msg_partition, msg_offset, msg_time FROM behavior_topic"
    )
    for partition, offset, time in rows(messages):
        times_by_partition[partition][offset] = time
    served_counts = Counter()
    for (
        _,
        partition,
        batch_messages,
        served_messages,
        served_offset,
        head_offset,
        messages_behind,
        seconds_behind,
        seconds_behind_before,
    ) in sorted(result):
        times = times_by_partition[partition]
        pending_times = [
            time
            for offset, time in times.items()
            if served_offset is None or offset > served_offset
        ]
        served_counts[partition] += batch_messages
        assert (served_messages, head_offset, messages_behind) == (
            served_counts[partition],
            max(times),
            len(pending_times),
        )
        assert served_messages + messages_behind == len(times)
        latest_time = max(times.values())
        assert seconds_behind == pytest.approx(
            (latest_time - min(pending_times, default=latest_time)).total_seconds()
        )
        if served_messages == batch_messages:
            assert seconds_behind_before == pytest.approx(
                (latest_time - min(times.values())).total_seconds()
            )
    assert served_counts == {
        partition: len(times) for partition, times in times_by_partition.items()
    }


def export_facts_and_dimensions(result: list[tuple], data_dir: str) -> None:
    expected_sql = f"""WITH {sql.CLEAN}, {sql.LIVE}, {sql.ARCHIVE},
    facts AS (
        SELECT {sql.BEHAVIOR_COLUMNS_SQL}, min(loaded) AS loaded
        FROM (SELECT {sql.BEHAVIOR_COLUMNS_SQL}, 1 AS loaded FROM clean UNION ALL SELECT {sql.BEHAVIOR_COLUMNS_SQL}, 2 FROM archive)
        GROUP BY ALL),
    referred AS (
        SELECT unnest(['user', 'item', 'category']) AS kind, unnest([user_id, item_id, category_id]) AS id, loaded
        FROM facts)
    SELECT kind, id, min(loaded), min(category_desc), count(*)
    FROM referred LEFT JOIN (SELECT 'category' AS kind, category_id AS id, category_desc FROM names) USING (kind, id)
    GROUP BY 1, 2"""
    assert_same_rows(
        [(*row[:2], *row[4:]) for row in result], run_duckdb(data_dir, expected_sql)
    )
    assert len(
        {(dimension, key) for dimension, _, key, *_ in result if key is not None}
    ) == len(result)
    assert all(
        previous_key == (key if first_load == 1 else None)
        for _, _, key, previous_key, first_load, *_ in result
    )
