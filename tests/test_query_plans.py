"""Check physical plans for performance problems that would not show up on small inputs."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame

from shoptrail.analytics import counts, rfm
from shoptrail.analytics.categories import join_listings
from shoptrail.analytics.cleaning import filter_valid_behaviors
from shoptrail.jobs import serving
from shoptrail.jobs.exports import export_tables
from shoptrail.plans import catalog
from shoptrail.plans.dataset import Dataset
from shoptrail.sources.csv_files import parse_behavior_lines
from tests.support import END, START, assert_same_rows

LAZY_QUERIES = [
    "abandoned_carts",
    "burst_users",
    "category_audience_overlap",
    "category_day_rollup",
    "heavy_hitters",
    "lookup_as_of_request",
    "purchase_funnel",
    "purchase_last_touch",
    "rfm_by_category",
    "rfm_monetary",
    "topic_lateness_report",
    "user_sessions",
]


@pytest.fixture
def plan(capsys):
    def capture_plan(df: DataFrame, mode: str = "formatted") -> str:
        capsys.readouterr()
        df.explain(mode=mode)
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def data(spark, sample_dir) -> Dataset:
    return Dataset(spark, sample_dir)


@pytest.mark.parametrize("name", LAZY_QUERIES)
def test_no_cross_join_python_udf_or_broadcast_hint(spark, sample_dir, plan, name):
    plan_text = plan(catalog.QUERIES[name](spark, sample_dir), "extended")
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython|InPandas|strategy=broadcast",
        plan_text,
    )


def test_date_range_and_behavior_type_filters_are_pushed_down(data, plan):
    pushed_filters = "".join(
        re.findall(
            "PushedFilters: .*",
            plan(rfm.get_listed_purchases(data.clean, data.categories)),
        )
    )
    assert f"GreaterThanOrEqual(behavior_timestamp,{START})" in pushed_filters
    assert f"LessThanOrEqual(behavior_timestamp,{END})" in pushed_filters
    assert "EqualTo(behavior_type,buy)" in pushed_filters


def test_small_category_table_is_broadcast_and_only_deduplication_shuffles(data, plan):
    plan_text = plan(join_listings(data.clean, data.categories), "simple")
    assert "BroadcastHashJoin" in plan_text
    assert plan_text.count("Exchange hashpartitioning") == 1


def test_buyer_ranking_avoids_window_over_user_rows(data, plan):
    windows = re.findall(
        r"Window\nInput.*", plan(rfm.buyer_scores(data.clean, data.categories))
    )
    assert windows
    assert not any("user_id" in window for window in windows)


def test_top_n_limit_is_applied_before_shuffle(data, plan):
    assert "TakeOrderedAndProject" in plan(
        counts.top_buyers(counts.count_user_behaviors(data.clean))
    )
    assert re.search(
        "WindowGroupLimit .* Partial",
        plan(counts.get_best_sellers(data.clean, data.names), "simple"),
    )


def test_search_key_filter_is_pushed_down(data, plan):
    data.warehouse.category_behavior_sum.replace(
        counts.count_category_behaviors(data.clean, data.categories)
    )
    assert "EqualTo(category_desc,Books)" in plan(
        serving.search(data.warehouse, category="Books")
    )


def test_requested_users_are_semi_joined_before_aggregation(data, plan):
    data.warehouse.user_behavior_count_score.replace(
        rfm.compute_scored_counts(data.clean, data.categories)
    )
    plan_text = plan(
        serving.answer_requests(data.warehouse, data.table("lookup_requests"), "user"),
        "simple",
    )
    assert (
        plan_text.index("partial_sum")
        < plan_text.index("LeftSemi")
        < plan_text.index("FileScan orc")
    )


def test_exported_tables_support_bucket_pruning_and_shuffle_free_joins(
    spark, data, plan
):
    warehouse = data.warehouse
    table_names = ["user_behavior_count", "user_score_merge"]
    export_tables(warehouse, "shop", table_names, buckets=4)
    warehouse.user_behavior_count.replace(counts.count_user_behaviors(data.clean))
    warehouse.user_score_merge.replace(rfm.buyer_scores(data.clean, data.categories))
    export_tables(warehouse, "shop", table_names, buckets=4)

    user_counts, scores = (spark.table(f"shop.{name}") for name in table_names)
    joined = rfm.join_counts_with_scores(user_counts, scores.hint("merge"))
    assert "Exchange" not in plan(joined)
    assert "SelectedBucketsCount: 1 out of 4" in plan(joined.where("user_id = '7'"))
    assert_same_rows(joined, rfm.compute_scored_counts(data.clean, data.categories))


@pytest.mark.parametrize(
    ("name", "large_scans"),
    [
        ("lookup_as_of_request", 2),
        ("purchase_funnel", 2),
        ("purchase_last_touch", 1),
        ("rfm_quintiles", 1),
    ],
)
def test_reused_aggregate_is_computed_once(spark, sample_dir, plan, name, large_scans):
    result = catalog.QUERIES[name](spark, sample_dir)
    result.collect()
    final_plan = plan(result, "simple").partition("== Initial Plan ==")[0]
    assert (
        len(
            re.findall(r"FileScan parquet \[\S*(?:behavior_type|msg_value)", final_plan)
        )
        == large_scans
    )


def test_merge_report_scans_each_write_once_without_comparing_rows(
    spark, awkward_dir, plan
):
    report = catalog.QUERIES["merge_behavior_delivery"](spark, awkward_dir)
    report.collect()
    final_plan = plan(report, "simple").partition("== Initial Plan ==")[0]
    assert final_plan.count("FileScan orc") == 2
    assert "user_id" not in final_plan


def test_parse_and_filter_codegen_stays_under_jit_method_size_limit(data, plan):
    plan_text = plan(
        filter_valid_behaviors(parse_behavior_lines(data.table("behavior_lines"))),
        "codegen",
    )
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", plan_text))) < 8_000
