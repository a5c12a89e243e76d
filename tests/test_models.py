"""Tests that held-out data does not leak into model training. Accuracy is tested with the named queries."""

from __future__ import annotations

from datetime import date

import pytest

from shoptrail.domain import day_start_epoch
from shoptrail.models.segments import segment_users
from shoptrail.plans import learning
from tests import awkward_shop
from tests.support import assert_same_rows, make_df, rows, write_inputs


@pytest.mark.parametrize(
    ("query", "first_hidden_day", "observed"),
    [
        (learning.purchase_propensity, date(2017, 12, 3), "bought"),
        (learning.forecast_hourly_views, date(2017, 12, 3), "actual_views"),
        (learning.recommend_items, date(2017, 12, 2), ""),
    ],
)
def test_held_out_days_do_not_affect_predictions(
    spark, awkward_dir, tmp_path, query, first_hidden_day, observed
):
    tables = awkward_shop.tables()
    tables["behavior_log"] = [
        row
        for row in tables["behavior_log"]
        if (row[4] or 0) < day_start_epoch(first_hidden_day)
    ]
    train_only_dir = write_inputs(tmp_path, tables)
    assert_same_rows(
        query(spark, train_only_dir).drop(observed),
        query(spark, awkward_dir).drop(observed),
    )


def test_held_out_category_names_do_not_affect_predictions(
    spark, awkward_dir, tmp_path
):
    tables = awkward_shop.tables()
    tables["category_codes"] = [
        (code, "Secret" if code == "17" else name)
        for code, name in tables["category_codes"]
    ]
    renamed_dir = write_inputs(tmp_path, tables)
    results = (
        learning.infer_category_names(spark, path).drop("listed_name")
        for path in (renamed_dir, awkward_dir)
    )
    assert_same_rows(*results)


@pytest.mark.parametrize("points", [1, 5, 6])
def test_segment_count_matches_distinct_points_up_to_limit(spark, points):
    users = [
        (f"{point}-{copy}", point, 0, 0, 0)
        for point in range(points)
        for copy in range(1 + 200 * (point == 0))
    ]
    counts_df = make_df(
        spark, "user_id string, pv bigint, fav bigint, cart bigint, buy bigint", users
    )
    labels = set(rows(segment_users(counts_df).select("pv", "segment")))
    assert len(labels) == points
    assert {segment for _, segment in labels} == set(range(min(points, 5)))
