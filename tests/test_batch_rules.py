"""Tests for cleaning, aggregation and scoring rules, using inputs small enough to verify by hand."""

from __future__ import annotations

from datetime import date

import pytest

from shoptrail.analytics import counts, journeys, rfm, searches, traffic, visits
from shoptrail.analytics.cleaning import clean_behaviors, filter_valid_behaviors
from shoptrail.domain import DAY, DayRange
from shoptrail.sources.inputs import SCHEMAS
from tests.support import END, START, assert_same_rows, behaviors, make_df, rows


@pytest.fixture
def categories(spark):
    records = [
        ("1", "Books"),
        ("2", "Books"),
        ("twice", "Tools"),
        ("twice", "Tools"),
        ("nameless", None),
    ]
    return make_df(spark, SCHEMAS["category_codes"], records)


def test_cleaning_drops_duplicate_incomplete_and_out_of_range_rows(spark):
    timestamps = [START - 1, START, 1511975142, 1511975142, END, END + 1, None]
    events = [("7", "i", "c", "pv", ts) for ts in timestamps]
    events += [
        ("07", "i", "c", "share", START),
        ("", "i", "c", "pv", START),
        ("7", "i", None, "pv", START),
    ]
    assert_same_rows(
        behaviors(spark, events).select("user_id", "behavior_date"),
        [
            ("7", "2017-11-25 00:00:00"),
            ("7", "2017-11-29 17:05:42"),
            ("7", "2017-12-03 23:59:59"),
            ("07", "2017-11-25 00:00:00"),
        ],
    )


def test_cleaning_accepts_custom_day_range_and_is_idempotent(spark):
    raw_df = make_df(
        spark,
        SCHEMAS["behavior_log"],
        [("u", "i", "c", "pv", ts) for ts in (-DAY - 1, -1, -1, 0)],
    )
    pre_epoch_range = DayRange(date(1969, 12, 31), date(1969, 12, 31))
    clean_df = clean_behaviors(raw_df, pre_epoch_range)
    assert rows(clean_df) == [
        ("u", "i", "c", "pv", -1, "1969-12-31 23:59:59", date(1969, 12, 31))
    ]
    assert_same_rows(clean_behaviors(clean_df, pre_epoch_range), clean_df)


def test_day_range_rejects_end_before_start():
    with pytest.raises(ValueError, match="before its start"):
        DayRange(date(2017, 12, 2), date(2017, 12, 1))


def test_category_lookup_affects_category_counts_but_not_user_counts(spark, categories):
    buys_df = behaviors(
        spark,
        [
            ("u", "i", code, "buy", START)
            for code in ("1", "2", "twice", "nameless", "unlisted")
        ],
    )
    assert_same_rows(
        counts.count_category_behaviors(buys_df, categories),
        [("Books", 0, 0, 0, 2), ("Tools", 0, 0, 0, 2)],
    )
    assert rows(counts.count_user_behaviors(buys_df)) == [("u", 0, 0, 0, 5)]


def test_top_five_ranks_earn_points_and_ties_share_a_rank(spark, categories):
    # User n makes 8 - n purchases, most recently n days before the anchor date. User "twin" ties with user 1.
    buys = [
        (str(n), f"i{k}", "1", "buy", END + 1 - n * DAY)
        for n in range(1, 8)
        for k in range(8 - n)
    ]
    buys += [("twin", f"i{k}", "nameless", "buy", END) for k in range(7)]
    points = {1: 5, 2: 4, 3: 3, 4: 2, 5: 1, 6: 0, 7: 0}
    expected = [
        (str(n), n, n, score, 8 - n, n, score, 2 * score) for n, score in points.items()
    ]
    assert_same_rows(
        rfm.buyer_scores(behaviors(spark, buys), categories),
        [*expected, ("twin", 1, 1, 5, 7, 1, 5, 10)],
    )


def test_only_buyers_in_known_categories_are_served(spark, categories):
    log = [
        ("viewer", "i", "1", "pv", END),
        ("lost", "i", "unlisted", "buy", END),
        ("kept", "i", "twice", "buy", END),
    ]
    clean_df = behaviors(spark, log)
    scores_df = rfm.buyer_scores(clean_df, categories, anchor=date(2017, 12, 10))
    serving_df = rfm.join_counts_with_scores(
        counts.count_user_behaviors(clean_df), scores_df
    )
    assert rows(serving_df.select("user_id", "buy", "f", "r")) == [("kept", 1, 2, 7)]


def test_rates_and_totals_are_null_for_empty_input(spark):
    empty_df = behaviors(spark, [])
    assert rows(traffic.compute_repurchase_rate(empty_df)) == [(0, 0, None)]
    assert rows(traffic.count_views_and_visitors(empty_df)) == [(None, 0)]


def test_gap_of_exactly_30_minutes_does_not_split_session(spark):
    timestamps = [START + offset for offset in (0, 1800, 3600, 5401)]
    result_df = visits.sessionize(
        behaviors(spark, [("u", "i", "c", "pv", ts) for ts in timestamps])
    )
    assert_same_rows(
        result_df.select("session_no", "start_second", "row_count"),
        [(1, START, 3), (2, START + 5401, 1)],
    )


def test_burst_detection_spans_hour_boundary_and_ignores_duplicates(spark):
    log = [("bot", "i", "c", "pv", START + 3600 + offset) for offset in range(-15, 15)]
    log += [("person", "i", "c", "pv", START + offset) for offset in range(29)] * 2
    raw_df = make_df(spark, SCHEMAS["behavior_log"], log)
    assert rows(visits.detect_bursts(filter_valid_behaviors(raw_df))) == [
        ("bot", 30, START + 3614, 30)
    ]


def test_search_corrections_are_limited_to_close_matches(spark):
    expected = {
        " BOOKS": ("Books", 0),
        "Boks": ("Books", 1),
        "oBoks": ("Books", 2),
        "Booxs": ("Boots", 2),
        "Bks": (None, None),
        "Books" * 500: (None, None),
    }
    requests = make_df(
        spark, "category string", [(text,) for text in [*expected, "Books", "", None]]
    )
    view = make_df(
        spark, "category_desc string, pv bigint", [("Books", 1), ("Boots", 9)]
    )
    assert_same_rows(
        searches.suggest_corrections(requests, view),
        [(text, 1, *match) for text, match in expected.items()],
    )


def test_funnel_counts_only_in_order_steps(spark):
    paths = {
        "full": "pv cart buy",
        "direct": "pv buy cart",
        "saver": "pv fav",
        "back": "buy fav pv",
        "blind": "buy",
    }
    events = [
        (user, "i", "1", step, START + n)
        for user, path in paths.items()
        for n, step in enumerate(path.split())
    ]
    names_df = make_df(
        spark, "category_id string, category_desc string", [("1", "Books")]
    )
    result_df = journeys.compute_funnel(behaviors(spark, events), names_df).select(
        "viewed", "saved", "bought", "bought_directly"
    )
    assert rows(result_df) == [(4, 3, 1, 1)]


def test_attributes_purchase_to_last_touch_and_breaks_ties_by_priority(spark):
    events = [
        ("i", "fav", 0),
        ("i", "pv", 5),
        ("i", "buy", 9),
        ("i", "pv", 20),
        ("i", "cart", 20),
        ("i", "buy", 20),
    ]
    events += [("j", "buy", 30), ("j", "pv", 31)]
    result_df = journeys.attribute_last_touch(
        behaviors(
            spark,
            [("u", item, "1", behavior, START + n) for item, behavior, n in events],
        )
    )
    assert_same_rows(
        result_df.select("touch_type", "seconds_before"),
        [("pv", 4), ("cart", 0), (None, None)],
    )


def test_cohort_retention_includes_days_without_returning_users(spark):
    active_days = [("a", 0), ("b", 0), ("a", 2), ("c", 2)]
    activity_df = behaviors(
        spark, [(user, "i", "1", "pv", START + day * DAY) for user, day in active_days]
    )
    day_1 = date(2017, 11, 25)
    day_3 = date(2017, 11, 27)
    expected = [
        (day_1, 0, 2, 2, 1.0),
        (day_1, 1, 2, 0, 0.0),
        (day_1, 2, 2, 1, 0.5),
        (day_3, 0, 1, 1, 1.0),
    ]
    assert_same_rows(traffic.compute_retention(activity_df, last_day=day_3), expected)


def test_quintile_scores_use_percent_rank_and_ties_score_equally(spark):
    buyers_df = make_df(
        spark, "r int, f bigint", [(1, 9), (2, 1), (3, 1), (4, 1), (5, 1), (6, 3)]
    )
    result_df = (
        rfm.compute_quintile_scores(buyers_df).orderBy("r").select("r_score", "f_score")
    )
    assert rows(result_df) == [(5, 5), (4, 3), (3, 3), (2, 3), (1, 3), (1, 4)]
