"""Check that sessionization gives the same result whether a user's rows are sorted in one task or split across many."""

from __future__ import annotations

import re

import pytest

from shoptrail.analytics import visits
from shoptrail.plans import shopping
from shoptrail.sources.inputs import SCHEMAS
from tests.support import (
    START,
    assert_same_rows,
    run_duckdb,
    make_df,
    rows,
    write_inputs,
)

USUAL_LOG = [(f"user {i}", "i", "c", "pv", START) for i in range(500)]


@pytest.fixture(
    params=["true", "user_id IN ('guest', 'u')", "false"],
    ids=["all busy", "some busy", "none busy"],
)
def any_split(request, monkeypatch) -> None:
    def select_skewed_users(behaviors, tasks):
        return behaviors.select("user_id").filter(request.param).distinct()

    monkeypatch.setattr(visits, "_busy_users", select_skewed_users, raising=False)


def test_non_skewed_users_are_shuffled_once(spark, tmp_path, capsys):
    sessions = shopping.user_sessions(
        spark, write_inputs(tmp_path, {"behavior_log": USUAL_LOG})
    )
    assert len(sessions.collect()) == len(USUAL_LOG)
    sessions.explain()
    final_plan = capsys.readouterr().out.partition("== Initial Plan ==")[0]
    assert "behavior_type" in "".join(re.findall("FileScan .*", final_plan))
    assert len(re.findall(r"Exchange \w+partitioning", final_plan)) == 1


@pytest.mark.parametrize(
    ("copies", "rows_per_sort"),
    [(100, 1_000), (4, 3)],
    ids=["large share", "large sort"],
)
def test_detects_skewed_user_even_if_all_rows_are_duplicates(
    spark, monkeypatch, copies, rows_per_sort
):
    monkeypatch.setattr(visits, "_ROWS_PER_SORT", rows_per_sort)
    events = make_df(
        spark,
        SCHEMAS["behavior_log"],
        USUAL_LOG + [("guest", "i", "c", "pv", START)] * copies,
    )
    assert rows(visits._busy_users(events, tasks=16)) == [("guest",)]


def test_sessions_are_independent_of_skew_classification(spark, awkward_dir, any_split):
    assert_same_rows(
        shopping.user_sessions(spark, awkward_dir),
        run_duckdb(awkward_dir, shopping.USER_SESSIONS_SQL),
    )


def test_sessionize_handles_nulls_empty_strings_duplicates_and_extreme_timestamps(
    spark, any_split
):
    # Synthetic rows, including invalid and duplicate records that cleaning would normally remove.
    min_ts, max_ts = -(2**31), 2**31 - 1
    events = [
        *[("u", "i", "c", "pv", START), ("u", None, None, None, START)] * 2,
        ("u", "i", "other", "pv", START),
        ("u", "", "c", "PV", START + 1800),
        ("u", "i", "c", "buy", START + 3600),
        ("u", "i", "c", "cart", START + 5401),
        ("u", "i", "c", "pv", None),
        (None, "i", "c", "pv", START),
        ("", None, "c", "fav", min_ts),
        ("", "i", "c", "fav", max_ts),
    ]
    # The row with a null timestamp takes session number 1, so that user's sessions start at 2.
    expected = [
        ("u", 2, START, START + 3600, 5, 2, 2, 0, 0, 1),
        ("u", 3, START + 5401, START + 5401, 1, 1, 0, 0, 1, 0),
        ("", 1, min_ts, min_ts, 1, 0, 0, 1, 0, 0),
        ("", 2, max_ts, max_ts, 1, 1, 0, 1, 0, 0),
    ]
    assert_same_rows(
        visits.sessionize(make_df(spark, SCHEMAS["behavior_log"], events)), expected
    )
    assert visits.sessionize(make_df(spark, SCHEMAS["behavior_log"], [])).isEmpty()
