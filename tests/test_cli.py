"""End-to-end tests for the command-line interface."""

from __future__ import annotations

import pytest

from shoptrail import cli
from shoptrail.plans import catalog
from tests.support import END, START, rows, write_lines


@pytest.fixture
def run(spark):
    """Provide a function that runs a CLI command in the test session and returns its result rows."""

    def run_command(*argv: str) -> list[tuple] | None:
        args = cli.build_parser().parse_args(argv)
        result = args.run(spark, args)
        return None if result is None else rows(result)

    return run_command


def test_batch_streaming_and_search_end_to_end(run, tmp_path):
    warehouse = str(tmp_path / "warehouse")
    topic = str(tmp_path / "topic")
    export_dir = write_lines(
        tmp_path / "export" / "a.csv",
        [f"ann,i,1,pv,{START}", f"ann,i,1,buy,{END}", "broken"],
    )
    categories_dir = write_lines(tmp_path / "listed" / "a.csv", ["1,Books"])

    assert ("behavior", 2, 1, None) in run(
        "refresh", warehouse, export_dir, categories_dir
    )
    assert len(run("preview", "behavior_csv", export_dir)) == 3
    assert run("preview", "category", warehouse) == [("1", "Books")]

    run("submit", topic, "ann", "i", "1", "pv", "cart")
    run("submit", topic, "bob", "i", "2", "buy")
    run("live", warehouse, topic, "--start", "earliest", "--once", "--monitor")
    assert len(run("replay", topic)) == 2
    assert run("search", warehouse, "--category", "Books", "--user", "ann") == [
        ("Books", True, "2", " - ", "1", "1")
    ]
    assert run("search", warehouse, "--user", "ann") == [
        ("ann", True, "2", " - ", "1", "1", *"115115", "10")
    ]
    assert run("search", warehouse, "--user", "bob") == [("bob", False, *[""] * 11)]
    assert run("search", warehouse) == []

    assert ("inserted", 1) in run(
        "rename", warehouse, write_lines(tmp_path / "newer" / "a.csv", ["2,Toys"])
    )
    assert not all(balanced for *_, balanced in run("audit", warehouse, topic))
    assert run("redrive", warehouse) == [("Toys", 1, 0, 0, 0, 1)]
    assert all(balanced for *_, balanced in run("audit", warehouse, topic))

    late_dir = write_lines(
        tmp_path / "late" / "a.csv", [f"ann,i,1,buy,{END}", f"ann,j,1,buy,{END}"]
    )
    assert run("deliver", warehouse, late_dir, "--name", "late")[-1][1:] == (1, 1, 1, 2)
    assert ("Books", 2, 0, 1, 2, 2) in run("reload", warehouse, "2017-12-04T00:00")
    assert run("rescore", warehouse, "--days", "2017-11-25..2017-12-03") == [
        ("ann", 1, 1, 5, 2, 1, 5, 10, 10)
    ]
    assert run("search", warehouse, "--user", "ann") == [
        ("ann", True, "2", " - ", "1", "2", *"115215", "10")
    ]

    assert ("category_behavior_sum", 1, 2, None) in run(
        "rebuild", warehouse, "--anchor", "2017-12-06"
    )
    assert run("search", warehouse, "--user", "ann") == [
        ("ann", True, "2", " - ", "1", "2", *"315215", "10")
    ]
    run("export", warehouse, "day_in_the_shop", "--tables", "behavior")
    assert run("sql", warehouse, "SELECT count(*) FROM day_in_the_shop.behavior") == [
        (3,)
    ]

    assert sorted(run("load-facts", warehouse, "1")) == [
        ("category", 1, 2),
        ("item", 1, 2),
        ("user", 1, 2),
    ]

    run("backfill", warehouse, "--days", "2017-12-04")
    query = "SELECT buy, f FROM user_behavior_count JOIN score_history USING (user_id)"
    assert run("sql", warehouse, query) == [(2, 2)]


def test_processes_submit_and_lookup_requests_in_bulk(run, awkward_dir, tmp_path):
    warehouse = str(tmp_path / "warehouse")
    topic = str(tmp_path / "topic")
    requests_path = f"{awkward_dir}/lookup_requests.parquet"
    run("rename", warehouse, write_lines(tmp_path / "listed" / "a.csv", ["1,Books"]))
    run("publish", topic, f"{awkward_dir}/submit_requests.parquet")
    run("live", warehouse, topic, "--start", "earliest", "--once")
    totals = run("sql", warehouse, "SELECT * FROM category_view")
    run("live-answers", warehouse, topic, requests_path, "--once")
    assert run("sql", warehouse, "SELECT * FROM category_view") == totals

    responses = run("answer", warehouse, requests_path, "category")
    assert {category for _, category, found, *_ in responses if found} == {"Books"}
    assert run(
        "sql", warehouse, "SELECT count(*) FROM search_answers WHERE route = 'category'"
    ) == [(len(responses),)]


def test_named_query_writes_to_output_directory(spark, awkward_dir, tmp_path):
    tz = spark.conf.get("spark.sql.session.timeZone")
    output_dir = str(tmp_path / "result")
    cli.main(
        [
            "--conf",
            f"spark.sql.session.timeZone={tz}",
            "--output",
            output_dir,
            "query",
            "top_buyers",
            awkward_dir,
        ]
    )
    assert spark.read.parquet(output_dir).count() == 10


def test_help_lists_every_named_query_with_description(capsys):
    with pytest.raises(SystemExit):
        cli.main(["query", "--help"])
    help_text = capsys.readouterr().out
    assert all(
        f"{name}\n    {catalog.get_query_description(name)}" in help_text
        for name in catalog.QUERIES
    )
