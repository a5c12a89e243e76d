"""Tests that warehouse jobs are idempotent and can be retried after a partial failure."""

from __future__ import annotations

import json
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from shoptrail.analytics.cleaning import clean_behaviors
from shoptrail.analytics.counts import count_category_behaviors, count_user_behaviors
from shoptrail.domain import DAY, DayRange
from shoptrail.jobs import batch, deliveries, exports, scores, serving, star
from shoptrail.jobs.whole_shop import run_end_to_end
from shoptrail.plans import checking, loading, scoring
from shoptrail.plans import serving as served
from shoptrail.plans import sql_parts as sql
from shoptrail.plans.dataset import Dataset
from shoptrail.sources.csv_files import read_behavior_csv
from shoptrail.sources.inputs import SCHEMAS
from shoptrail.sources.tables import Table
from shoptrail.sources.topics import MESSAGE_SCHEMA, FolderTopic
from shoptrail.streaming.counters import (
    archive_behaviors,
    count_categories,
    count_users,
    set_aside_rejects,
)
from shoptrail.streaming.runner import catch_up
from tests import awkward_shop
from tests.support import (
    START,
    assert_same_rows,
    to_multiset,
    behaviors,
    run_duckdb,
    make_df,
    rows,
    write_inputs,
    write_lines,
)


@pytest.fixture
def data(spark, awkward_dir) -> Dataset:
    return Dataset(spark, awkward_dir)


@pytest.fixture
def delivery(tmp_path) -> str:
    return write_lines(
        tmp_path / "delivery" / "part.csv",
        [line for *_, line in awkward_shop.behavior_lines()],
    )


def send_message(
    spark,
    topic: FolderTopic,
    offset: int,
    user: str,
    behavior: str,
    category: str = "1",
) -> None:
    """Append a message timestamped before the reload cutoff."""
    value = json.dumps(
        {
            "user_id": user,
            "item_id": f"i{offset}",
            "category_id": category,
            f"{behavior}_val": True,
        }
    )
    topic.append(
        make_df(spark, MESSAGE_SCHEMA, [(0, offset, awkward_shop.LIVE_START, value)])
    )


@pytest.fixture
def bookshop(spark, warehouse):
    """Return a warehouse seeded with one category and one purchase."""
    warehouse.category.replace(
        make_df(spark, "code string, name string", [("1", "Books")])
    )
    warehouse.category_id_desc.replace(
        warehouse.category.read().toDF("category_id", "category_desc")
    )
    warehouse.behavior.replace(behaviors(spark, [("ann", "i", "1", "buy", START)]))
    return warehouse


def inject_write_failure(
    table: Table, monkeypatch: pytest.MonkeyPatch, write_no: int = 1
) -> None:
    """Make the ``write_no``-th upcoming write to ``table`` fail (the next write by default)."""
    original_write = Table._write
    countdown = iter(range(write_no - 1, -1, -1))

    def failing_write(self, *args):
        if self is table and not next(countdown):
            monkeypatch.undo()
            raise InterruptedError
        return original_write(self, *args)

    monkeypatch.setattr(Table, "_write", failing_write)


def test_interrupted_refresh_completes_on_retry(data, delivery, tmp_path, monkeypatch):
    categories_dir = write_lines(
        tmp_path / "categories" / "part.csv", awkward_shop.CATEGORY_LINES
    )
    source_bytes = Path(delivery, "part.csv").read_bytes()
    inject_write_failure(data.warehouse.user_score_merge, monkeypatch)
    with pytest.raises(InterruptedError):
        batch.run_full_refresh(data.warehouse, delivery, categories_dir)

    totals_df = batch.run_full_refresh(data.warehouse, delivery, categories_dir)
    assert_same_rows(
        totals_df, run_duckdb(data.data_dir, loading.BATCH_REFRESH_FROM_FILES_SQL)
    )
    assert Path(delivery, "part.csv").read_bytes() == source_bytes

    log_cte = f"WITH {sql.DELIVERED}, behavior_log AS (SELECT {sql.BEHAVIOR_COLUMNS_SQL} FROM parsed_lines)"
    assert_same_rows(
        data.warehouse.days_found.read(),
        run_duckdb(data.data_dir, log_cte + checking.CHECK_BEHAVIOR_DAYS_SQL),
    )
    delivered = rows(
        run_duckdb(
            data.data_dir,
            f"WITH {sql.DELIVERED} SELECT user_id, behavior_type FROM delivered",
        )
    )
    type_counts = {
        (behavior_type,): count
        for behavior_type, count, _ in rows(data.warehouse.types_found.read())
    }
    assert type_counts == to_multiset(
        (behavior_type,) for _, behavior_type in delivered
    )
    assert batch.count_stored_users(data.warehouse) == len(
        {user for user, _ in delivered}
    )


def test_behavior_table_is_written_with_one_file_per_task(spark, sample_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "32")
    data = Dataset(session, sample_dir)
    assert (
        len(
            batch.store_behaviors(
                data.warehouse, data.table("behavior_log")
            ).inputFiles()
        )
        == 36
    )


def test_end_to_end_retry_counts_submissions_once_and_skips_older_messages(
    spark, data, tmp_path, monkeypatch
):
    topic = FolderTopic(str(tmp_path / "topic"))
    send_message(spark, topic, 0, "guest", "pv")
    inputs = [
        data.csv_folder("behavior_lines"),
        data.csv_folder("category_lines"),
        topic,
    ]
    inputs += [data.table("submit_requests"), data.table("lookup_requests")]
    inject_write_failure(data.warehouse.user_increments, monkeypatch, write_no=2)
    with pytest.raises(StreamingQueryException, match="InterruptedError"):
        run_end_to_end(data.warehouse, *inputs)
    assert not topic.published(spark).isEmpty()
    assert_same_rows(
        run_end_to_end(data.warehouse, *inputs),
        run_duckdb(data.data_dir, served.ANSWER_FROM_FILES_AND_FORMS_SQL),
    )


def test_catalog_scoring_overwrites_previous_run(spark, data, tmp_path):
    database = exports.Database(
        spark, "scored_twice", str(tmp_path / "catalog"), buckets=2
    )
    for raw_df in (data.table("behavior_log").limit(50), data.table("behavior_log")):
        exports.score_in_catalog(database, raw_df, data.categories)
    result_df = spark.sql("SELECT * FROM scored_twice.user_behavior_count_score")
    assert_same_rows(
        result_df, run_duckdb(data.data_dir, scoring.USER_BEHAVIOR_COUNT_SCORE_SQL)
    )


def test_fact_load_retries_are_idempotent_and_preserve_surrogate_keys(
    spark, data, monkeypatch
):
    first_df = behaviors(spark, [("b", "i", "1", "pv", START)])
    second_df = behaviors(
        spark, [("b", "i", "1", "pv", START), ("a", "i", "x", "buy", START)]
    )
    star.load_facts(data.warehouse, first_df, data.names, 1)
    inject_write_failure(data.warehouse.behavior_facts, monkeypatch)
    with pytest.raises(InterruptedError):
        star.load_facts(data.warehouse, second_df, data.names, 2)
    for _ in range(2):
        star.load_facts(data.warehouse, second_df, data.names, 2)
    assert_same_rows(data.warehouse.user_dimension.read(), [("b", 1, 1), ("a", 2, 2)])
    assert_same_rows(
        data.warehouse.category_dimension.read(),
        [("1", 1, 1, "Books"), ("x", 2, 2, None)],
    )
    assert_same_rows(
        data.warehouse.behavior_facts.read().drop("day"),
        [(1, 1, 1, "pv", START), (2, 1, 2, "buy", START)],
    )


def test_reused_name_with_different_rows_is_a_new_delivery(spark, warehouse):
    first_df, second_df = (
        behaviors(spark, [("u", item, "1", "buy", START)]) for item in ("i", "j")
    )
    deliveries.apply_delivery(warehouse, first_df, "late")
    before = warehouse.behavior.read()
    deliveries.apply_delivery(warehouse, second_df, "late")
    assert rows(
        deliveries.build_merge_report(
            before, second_df, warehouse.behavior.read()
        ).drop("day")
    ) == [(1, 0, 1, 2)]
    assert rows(warehouse.user_behavior_count.read()) == [("u", 0, 0, 0, 2)]


@pytest.mark.parametrize(
    ("is_stored", "is_sent", "expected"),
    [
        (True, True, [(25, 1, 1, 1, 2), (26, 1, 0, 0, 1), (27, 0, 0, 1, 1)]),
        (True, False, [(25, 1, 0, 0, 1), (26, 1, 0, 0, 1)]),
        (False, True, [(25, 0, 0, 2, 2), (27, 0, 0, 1, 1)]),
    ],
    ids=["both", "empty delivery", "empty table"],
)
def test_merge_report_excludes_duplicate_and_incomplete_rows(
    spark, tmp_path, is_stored, is_sent, expected
):
    # Synthetic rows and CSV lines, some deliberately malformed.
    log = [
        ("u", "i", "1", "pv", START),
        ("u", "i", "1", "pv", START + DAY),
        (None, "i", "1", "pv", START),
    ] * 2
    texts = [
        f"u,i,1,pv,{START}",
        f"u,j,1,pv,{START}",
        f"u,i,1,pv,{START + 2 * DAY}",
        f",i,1,pv,{START}",
        "",
    ] * 2
    lines = [(line_no, "late.csv", text) for line_no, text in enumerate(texts)]
    inputs = {
        "behavior_log": log if is_stored else [],
        "behavior_lines": lines if is_sent else [],
    }
    report_df = loading.merge_behavior_delivery(spark, write_inputs(tmp_path, inputs))
    assert_same_rows(
        report_df, [(date(2017, 11, day), *counts) for day, *counts in expected]
    )


def test_repeated_delivery_is_reported_as_existing_rows(spark, warehouse):
    delivery_df = behaviors(
        spark, [("u", item, "1", "buy", START) for item in ("i", "j")]
    )
    for name, expected in [
        ("late", (0, 0, 2, 2)),
        ("late", (2, 2, 0, 2)),
        ("again", (2, 2, 0, 2)),
    ]:
        before = deliveries.read_behavior_parts(warehouse)
        deliveries.merge_delivery(warehouse, delivery_df, name)
        report_df = deliveries.build_merge_report(
            before, delivery_df, deliveries.read_behavior_parts(warehouse)
        )
        assert rows(report_df.drop("day")) == [expected]


def test_delivery_is_counted_once_when_retried_or_renamed(
    spark, data, delivery, monkeypatch
):
    warehouse = data.warehouse
    delivery_df = clean_behaviors(read_behavior_csv(spark, delivery))
    warehouse.user_behavior_count.replace(
        count_user_behaviors(warehouse.behavior.replace(data.clean))
    )
    inject_write_failure(warehouse.user_behavior_count, monkeypatch)
    with pytest.raises(InterruptedError):
        deliveries.apply_delivery(warehouse, delivery_df, "late")

    assert not deliveries.apply_delivery(warehouse, delivery_df, "late").isEmpty()
    assert deliveries.apply_delivery(warehouse, delivery_df, "again").isEmpty()
    expected = run_duckdb(data.data_dir, loading.UPSERT_USER_COUNTS_SQL).drop_columns(
        "outcome"
    )
    assert_same_rows(warehouse.user_behavior_count.read(), expected)
    assert_same_rows(count_user_behaviors(warehouse.behavior.read()), expected)


def test_delivery_repeated_after_rebuild_is_counted_once(spark, warehouse):
    first_df, second_df = (
        behaviors(spark, [("u", item, "1", "buy", START)]) for item in ("i", "j")
    )
    deliveries.apply_delivery(warehouse, first_df, "late")
    batch.rebuild_derived_tables(warehouse, date(2017, 12, 4))
    deliveries.apply_delivery(warehouse, first_df, "late")
    deliveries.apply_delivery(warehouse, second_df, "later")
    assert rows(warehouse.user_behavior_count.read()) == [("u", 0, 0, 0, 2)]


def test_category_name_upsert_is_idempotent(data):
    data.store_names()
    deliveries.upsert_names(data.warehouse, data.newer_names)
    assert set(
        rows(
            deliveries.upsert_names(data.warehouse, data.newer_names).select("outcome")
        )
    ) == {("unchanged",)}


def test_reloads_do_not_double_count_live_increments(data):
    warehouse = data.warehouse
    data.store_names()
    catch_up(warehouse, data.topic, [count_categories, archive_behaviors])
    for _ in range(2):
        warehouse.category_behavior_sum.replace(
            count_category_behaviors(data.clean, data.categories)
        )
    before = serving.category_view(warehouse).drop("live_increments")

    for _ in range(2):
        batch.reload_categories(
            warehouse, data.valid, data.categories, served.RELOAD_CUT
        )
    assert_same_rows(
        serving.category_view(warehouse),
        run_duckdb(data.data_dir, served.RELOAD_BATCH_UNDER_STREAM_SQL),
    )
    assert_same_rows(before, run_duckdb(data.data_dir, served.MERGED_CATEGORY_VIEW_SQL))
    with pytest.raises(ValueError, match="on the hour"):
        batch.reload_categories(
            warehouse, data.valid, data.categories, served.RELOAD_CUT + 1
        )


def test_message_before_cutoff_is_counted_once_across_reloads_failures_and_rebuilds(
    spark, bookshop, tmp_path, monkeypatch
):
    topic = FolderTopic(str(tmp_path / "topic"))

    def consume() -> None:
        catch_up(bookshop, topic, [count_categories, archive_behaviors, count_users])

    def reload() -> None:
        for job in (batch.reload_categories, batch.reload_users):
            job(
                bookshop,
                bookshop.behavior.read(),
                bookshop.category.read(),
                served.RELOAD_CUT,
            )

    def get_buy_and_increment_counts() -> list[tuple]:
        views = serving.category_view(bookshop), serving.user_view(bookshop)
        return [
            row for view in views for row in rows(view.select("buy", "live_increments"))
        ]

    send_message(spark, topic, 0, "ann", "buy")
    consume()
    reload()
    assert get_buy_and_increment_counts() == [(2, 0), (2, 0)]

    send_message(spark, topic, 1, "ann", "buy")
    inject_write_failure(bookshop.user_increments, monkeypatch)
    with pytest.raises(StreamingQueryException):
        consume()
    assert get_buy_and_increment_counts() == [(3, 1), (2, 0)]
    reload()
    consume()
    assert get_buy_and_increment_counts() == [(3, 0), (3, 1)]

    inject_write_failure(bookshop.user_behavior_count_score, monkeypatch)
    with pytest.raises(InterruptedError):
        reload()
    assert get_buy_and_increment_counts() == [(3, 0), (3, 1)]
    batch.rebuild_derived_tables(bookshop, date(2017, 12, 4))
    assert get_buy_and_increment_counts() == [(3, 0), (3, 0)]
    assert rows(serving.user_view(bookshop).select("r", "f")) == [(1, 3)]


def test_user_reload_scans_behaviors_for_only_one_write(bookshop, monkeypatch):
    stored_df = bookshop.behavior.read()
    df_class, inputs_per_write = type(stored_df), []
    get_writer = df_class.write.fget

    def spy_get_writer(df):
        inputs_per_write.append(set(df.inputFiles()))
        return get_writer(df)

    monkeypatch.setattr(df_class, "write", property(spy_get_writer))
    batch.reload_users(bookshop, stored_df, bookshop.category.read(), served.RELOAD_CUT)
    assert sum(files >= set(stored_df.inputFiles()) for files in inputs_per_write) == 1


def test_user_reload_deduplicates_and_keeps_invalid_rows(spark, bookshop):
    # Synthetic rows, including invalid ones that cleaning would drop.
    log = [
        ("ann", "i", "1", "buy", START),
        ("ann", None, "1", "buy", START),
        ("ann", "i", "unlisted", "buy", START + DAY),
        ("ann", "i", "1", "pv", START),
        ("bob", "i", "1", "BUY", START),
        ("bob", "i", None, None, START),
        ("", "i", "1", "cart", None),
        (None, "i", "1", "buy", START),
    ]
    archived = [
        ("ann", "i", "1", "buy", START),
        ("ann", "i", "1", "pv", START),
        ("ann", "j", "1", "buy", START),
    ]
    bookshop.archive.append(behaviors(spark, archived), "live_0")
    bookshop.user_increments.append(
        make_df(spark, bookshop.user_increments.schema, []), "live_0"
    )

    raw_df = make_df(spark, SCHEMAS["behavior_log"], log * 2)
    batch.reload_users(bookshop, raw_df, bookshop.category.read(), served.RELOAD_CUT)
    expected_counts = [
        ("ann", 1, 0, 0, 4),
        ("bob", 0, 0, 0, 0),
        ("", 0, 0, 1, 0),
        (None, 0, 0, 0, 1),
    ]
    assert_same_rows(bookshop.user_behavior_count.read(), expected_counts)
    assert_same_rows(
        bookshop.user_score_merge.read().select("user_id", "r", "f"),
        [("ann", 11, 3), (None, 11, 1)],
    )
    assert rows(serving.user_view(bookshop).select("user_id", "buy", "score")) == [
        ("ann", 4, 10)
    ]


def test_reload_fails_if_counted_messages_were_not_archived(spark, bookshop, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"))
    for offset, steps in enumerate(
        [[count_categories], [count_categories, archive_behaviors]]
    ):
        send_message(spark, topic, offset, "ann", "buy")
        catch_up(bookshop, topic, steps)
    with pytest.raises(ValueError, match="from its start"):
        batch.reload_categories(
            bookshop,
            bookshop.behavior.read(),
            bookshop.category.read(),
            served.RELOAD_CUT,
        )


def test_redriven_message_is_counted_once_after_reload_without_its_category(
    spark, bookshop, tmp_path
):
    topic = FolderTopic(str(tmp_path / "topic"))
    send_message(spark, topic, 0, "ann", "pv", category="2")
    catch_up(
        bookshop,
        topic,
        [count_categories, count_users, archive_behaviors, set_aside_rejects],
    )
    serving.redrive_quarantined(
        bookshop,
        make_df(spark, "category_id string, category_desc string", [("2", "Toys")]),
    )
    for job in (batch.reload_categories, batch.reload_users):
        job(
            bookshop,
            bookshop.behavior.read(),
            bookshop.category.read(),
            served.RELOAD_CUT,
        )
    assert_same_rows(
        serving.category_view(bookshop).select("category_desc", "pv"),
        [("Books", 0), ("Toys", 1)],
    )
    assert_same_rows(serving.user_view(bookshop).select("user_id", "pv"), [("ann", 1)])


def test_rebuild_preserves_live_purchases_from_rescore(spark, bookshop, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"))
    send_message(spark, topic, 0, "ann", "buy")
    catch_up(bookshop, topic, [archive_behaviors])
    scores.rescore(
        bookshop,
        bookshop.behavior.read(),
        bookshop.category.read(),
        scoring.EXPORT_AND_LIVE_DAYS,
    )
    batch.rebuild_derived_tables(bookshop, date(2017, 12, 4))
    assert rows(serving.user_view(bookshop).select("r", "f")) == [(2, 2)]


@pytest.mark.parametrize(
    ("table", "errors", "flagged"),
    [
        ("category_increments", [], (0, 0, True)),
        ("category_increments", [("Books", -1, 0), ("Toys", 1, 0)], (2, 0, False)),
        ("category_increments", [("Books", -1, 1)], (1, 0, False)),
        ("user_increments", [("ann", 1, 0)], (0, 1, False)),
    ],
    ids=["right", "wrong description", "wrong counter", "doubled user"],
)
def test_reconciliation_compares_every_counter_per_key(
    spark, bookshop, tmp_path, table, errors, flagged
):
    topic = FolderTopic(str(tmp_path / "topic"))
    target = bookshop.table(table)
    send_message(spark, topic, 0, "ann", "pv")
    catch_up(bookshop, topic, [count_categories, count_users])
    hour = target.read().first().hour_second
    target.append(
        make_df(
            spark,
            target.schema,
            [(hour, key, pv, 0, 0, buy) for key, pv, buy in errors],
        ),
        "made-up",
    )
    report_df = serving.reconcile_live_counts(bookshop, topic.read(spark))
    assert rows(report_df.select("wrong_descriptions", "wrong_users", "balanced")) == [
        flagged
    ]


def test_redrive_moves_quarantined_messages_into_both_views_once(data):
    warehouse = data.warehouse
    data.store_names()
    catch_up(warehouse, data.topic, [count_categories, count_users, set_aside_rejects])

    def get_totals() -> list[int]:
        views = (serving.category_view(warehouse), serving.user_view(warehouse))
        return [
            serving.quarantine(warehouse).count(),
            *(view.groupBy().sum("pv").first()[0] for view in views),
        ]

    quarantined, category_pv, user_pv = get_totals()
    recovered, pv = (
        serving.redrive_quarantined(warehouse, data.newer_names)
        .groupBy()
        .sum("recovered", "pv")
        .first()
    )
    assert serving.redrive_quarantined(warehouse, data.newer_names).isEmpty()
    assert get_totals() == [quarantined - recovered, category_pv + pv, user_pv + pv]
    assert ("No category for idunlisted",) in to_multiset(
        serving.quarantine(warehouse).select("note")
    )


def test_backfill_overwrites_only_days_in_range(spark, warehouse):
    categories_df = make_df(spark, "code string, name string", [("1", "Books")])
    day_1, day_2, day_3 = (date(2017, 11, day) for day in (26, 27, 28))
    early_df = behaviors(spark, [("a", "i", "1", "buy", START)])
    late_df = behaviors(spark, [("b", "i", "1", "buy", START + 5 * DAY)])

    scores.backfill_scores(warehouse, early_df, categories_df, DayRange(day_1, day_3))
    scores.backfill_scores(warehouse, late_df, categories_df, DayRange(day_2, day_2))
    history_df = scores.score_history(warehouse)
    assert_same_rows(
        history_df.select("anchor_day", "user_id", "r"),
        [(day_1, "a", 1), (day_3, "a", 3)],
    )
