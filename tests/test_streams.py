"""Check that streaming results match batch results across multiple micro-batches, crashes and restarts."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from shoptrail.analytics import rfm
from shoptrail.analytics.counts import count_category_behaviors
from shoptrail.analytics.messages import encode_forms
from shoptrail.jobs import deliveries, serving
from shoptrail.plans import live
from shoptrail.plans.dataset import Dataset
from shoptrail.plans.serving import STREAM_LIVE_LOOKUPS_SQL
from shoptrail.sources.inputs import SCHEMAS
from shoptrail.sources.tables import Table
from shoptrail.sources.topics import (
    MESSAGE_SCHEMA,
    FolderTopic,
    KafkaTopic,
    ConsumerPosition,
    open_topic,
    stream_parquet,
)
from shoptrail.streaming import carts, counters, trending, visits
from shoptrail.streaming.csv_intake import start_csv_intake
from shoptrail.streaming.freshness import freshness_monitor
from shoptrail.streaming.live_searches import start_live_searches
from shoptrail.streaming.resends import start_resend_filter
from shoptrail.streaming.runner import MicroBatch, catch_up, start_live_job
from tests import awkward_shop, exact_answers
from tests.support import (
    START,
    assert_same_rows,
    behaviors,
    run_duckdb,
    make_df,
    rows,
    write_lines,
)

ALL_STEPS = [
    counters.count_categories,
    counters.count_users,
    counters.set_aside_rejects,
    counters.archive_behaviors,
    visits.track_visits,
]
VIEW = '{"user_id":"u","item_id":"i","category_id":"1","pv_val":true}'


def crash(batch: MicroBatch) -> None:
    raise RuntimeError("made-up crash")


def split_in_three(items: Sequence) -> list[Sequence]:
    return [items[start::3] for start in range(3)]


def remove_last_commit(checkpoint_dir: str) -> None:
    """Delete the latest checkpoint commit to simulate a crash after a batch is written but before it is committed."""
    commits_dir = Path(checkpoint_dir) / "commits"
    last_batch_id = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
    )
    for file in commits_dir.iterdir():
        if file.name in (str(last_batch_id), f".{last_batch_id}.crc"):
            file.unlink()


@pytest.fixture
def topic(tmp_path) -> FolderTopic:
    return FolderTopic(str(tmp_path / "topic"))


@pytest.fixture
def named_warehouse(spark, warehouse):
    warehouse.category_id_desc.replace(
        make_df(spark, "category_id string, category_desc string", [("1", "Books")])
    )
    return warehouse


@pytest.fixture(scope="module")
def consumed(spark, awkward_dir, tmp_path_factory):
    """Return the warehouse after consuming the topic in three out-of-order batches, with two simulated crashes."""
    data = Dataset(spark, awkward_dir)
    topic = FolderTopic(str(tmp_path_factory.mktemp("waves") / "topic"))
    data.store_names()
    first, second, third = (
        make_df(spark, MESSAGE_SCHEMA, batch)
        for batch in split_in_three(awkward_shop.behavior_topic())
    )

    topic.append(first)
    catch_up(data.warehouse, topic, ALL_STEPS)
    topic.append(second)
    for completed_steps in (1, len(ALL_STEPS)):
        with pytest.raises(StreamingQueryException, match="made-up crash"):
            catch_up(data.warehouse, topic, [*ALL_STEPS[:completed_steps], crash])
    topic.append(third)
    catch_up(data.warehouse, topic, ALL_STEPS)
    return data.warehouse


@pytest.mark.parametrize(
    ("result", "statement"),
    [
        pytest.param(
            serving.category_view, live.STREAM_CATEGORY_COUNTS_SQL, id="categories"
        ),
        pytest.param(
            lambda warehouse: warehouse.category_increments.read(),
            live.STREAM_HOURLY_CATEGORY_COUNTS_SQL,
            id="hours",
        ),
        pytest.param(serving.user_view, live.STREAM_USER_COUNTS_SQL, id="users"),
        pytest.param(serving.quarantine, live.STREAM_REJECTS_SQL, id="rejects"),
        pytest.param(
            lambda warehouse: warehouse.archive.read(),
            live.ARCHIVE_STREAM_BEHAVIORS_SQL,
            id="archive",
        ),
        pytest.param(visits.live_sessions, live.STREAM_USER_SESSIONS_SQL, id="visits"),
    ],
)
def test_results_are_unaffected_by_batching_and_crashes(
    consumed, awkward_dir, result, statement
):
    expected = run_duckdb(awkward_dir, statement)
    assert_same_rows(result(consumed).select(*expected.column_names), expected)


def refuse_to_read(table: Table, *version: int, **options: bool) -> None:
    raise AssertionError(f"a micro-batch read the history in {table.path}")


@pytest.mark.parametrize(
    ("job", "start", "result", "statement"),
    [
        (
            "resends",
            start_resend_filter,
            lambda warehouse: warehouse.first_copies.read(),
            live.STREAM_DROP_RESENDS_SQL,
        ),
        (
            "trending",
            trending.start_trending,
            trending.trending_items,
            live.STREAM_TRENDING_ITEMS_SQL,
        ),
        (
            "carts",
            carts.start_cart_matching,
            carts.cart_outcomes,
            live.STREAM_CART_TO_BUY_SQL,
        ),
    ],
    ids=["resends", "trending", "carts"],
)
def test_keyed_state_persists_across_batches_and_restarts_without_table_reads(
    spark, awkward_dir, warehouse, topic, monkeypatch, job, start, result, statement
):
    with monkeypatch.context() as patch:
        patch.setattr(Table, "read", refuse_to_read)
        for batch_index, batch in enumerate(
            split_in_three(awkward_shop.behavior_topic())
        ):
            topic.append(make_df(spark, MESSAGE_SCHEMA, batch))
            start(warehouse, topic, interval=None).awaitTermination()
            if batch_index == 1:
                remove_last_commit(warehouse.checkpoint(job))
    assert_same_rows(result(warehouse), run_duckdb(awkward_dir, statement))


def test_retry_arriving_thirty_hours_late_is_deduplicated(spark, warehouse, topic):
    for offset, hours in enumerate([0, 30, 0]):
        sent_at = awkward_shop.LIVE_START + timedelta(hours=hours)
        topic.append(make_df(spark, MESSAGE_SCHEMA, [(0, offset, sent_at, VIEW)]))
        start_resend_filter(warehouse, topic, interval=None).awaitTermination()
    assert warehouse.first_copies.read().count() == 2


def test_csv_ingestion_is_exactly_once_across_batches_and_replays(
    awkward_dir, warehouse, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch:
        patch.setattr(Table, "read", refuse_to_read)
        for batch_index, batch in enumerate(
            split_in_three(awkward_shop.behavior_lines())
        ):
            landing_dir = write_lines(
                tmp_path / "landing" / f"{batch_index}.csv",
                [line for *_, line in batch],
            )
            start_csv_intake(warehouse, landing_dir, interval=None).awaitTermination()
        remove_last_commit(warehouse.checkpoint("csv-after-0"))
        start_csv_intake(warehouse, landing_dir, interval=None).awaitTermination()

    expected = run_duckdb(awkward_dir, live.STREAM_INGEST_CSV_FILES_SQL)
    assert_same_rows(warehouse.daily_traffic.read(), expected)
    assert warehouse.behavior.read().count() == sum(expected["row_count"].to_pylist())


def test_daily_traffic_includes_rows_written_by_other_jobs(spark, warehouse, tmp_path):
    def ingest_and_count(filename: str, *users: str) -> tuple[int, int, int]:
        landing_dir = write_lines(
            tmp_path / "landing" / filename,
            [f"{user},i,1,pv,{START}" for user in users],
        )
        start_csv_intake(warehouse, landing_dir, interval=None).awaitTermination()
        return (
            warehouse.behavior.read().count(),
            *warehouse.daily_traffic.read().select("row_count", "uv").first(),
        )

    assert ingest_and_count("first.csv", "ann") == (1, 1, 1)
    deliveries.merge_delivery(
        warehouse, behaviors(spark, [("bob", "i", "1", "pv", START)]), "late"
    )
    assert ingest_and_count("second.csv", "cy", "ann") == (3, 3, 3)
    assert ingest_and_count("third.csv", "bob", "di") == (4, 4, 4)


def test_start_from_latest_counts_all_new_forms_regardless_of_request_id(
    spark, named_warehouse, topic
):
    for request_ids in (range(10**18, 10**18 + 20), range(100)):
        forms = [
            (request_id, awkward_shop.LIVE_START, "u", "i", "1", "1", None, None, None)
            for request_id in request_ids
        ]
        topic.publish(encode_forms(make_df(spark, SCHEMAS["submit_requests"], forms)))
        steps = [counters.count_categories, freshness_monitor(topic)]
        start_live_job(
            named_warehouse, topic, steps, start="latest", interval=None
        ).awaitTermination()
    assert serving.category_view(named_warehouse).first().pv == 100
    assert rows(
        named_warehouse.freshness.read()
        .groupBy()
        .sum("served_messages", "messages_behind")
    ) == [(100, 0)]


def test_second_job_cannot_double_count_messages(spark, named_warehouse, topic):
    topic.append(
        make_df(spark, MESSAGE_SCHEMA, [(0, 0, awkward_shop.LIVE_START, VIEW)])
    )
    catch_up(named_warehouse, topic, [counters.count_both])
    with pytest.raises(StreamingQueryException, match="job 'live' keeps"):
        catch_up(named_warehouse, topic, [counters.count_both], job="other")
    assert serving.category_view(named_warehouse).first().pv == 1


def test_freshness_monitor_tracks_consumer_lag_across_partitions(
    spark, awkward_dir, named_warehouse, tmp_path
):
    topic = FolderTopic(str(tmp_path / "topic"), files_per_batch=1)
    messages = awkward_shop.behavior_topic()
    for batch in (messages[:1], messages[1:400], messages[400:]):
        topic.append(make_df(spark, MESSAGE_SCHEMA, batch).coalesce(1))
    catch_up(named_warehouse, topic, [freshness_monitor(topic)])
    report = named_warehouse.freshness.read().drop("served_micros", "measured_at")
    exact_answers.stream_freshness_monitor(rows(report), awkward_dir)
    assert_same_rows(
        report.groupBy("batch_no").sum("messages_behind"),
        enumerate([len(messages) - 1, len(messages) - 400, 0]),
    )


def test_start_from_latest_skips_backlog_and_fully_counts_large_batch(
    spark, named_warehouse, topic
):
    def make_view_messages(start_offset: int, count: int):
        offsets = spark.range(start_offset, start_offset + count, numPartitions=1)
        return offsets.select(F.lit(0), "id", F.current_timestamp(), F.lit(VIEW)).toDF(
            *topic.read(spark).columns
        )

    topic.append(
        make_df(spark, MESSAGE_SCHEMA, [(0, 0, awkward_shop.LIVE_START, VIEW)])
    )
    query = start_live_job(
        named_warehouse,
        topic,
        [counters.count_categories],
        start="latest",
        interval=0.2,
    )
    try:
        topic.append(make_view_messages(1, 10_000))
        query.processAllAvailable()
        result = serving.search(named_warehouse, category="Books")
        assert rows(result) == [("Books", True, "10000", " - ", " - ", " - ")]
    finally:
        query.stop()


def test_search_includes_prior_batches_and_earlier_messages_in_current_batch(
    spark, named_warehouse, topic, tmp_path
):
    requests_dir = str(tmp_path / "requests")
    for minute in (0, 10):
        times = [
            awkward_shop.LIVE_START + timedelta(minutes=minute + delta)
            for delta in range(3)
        ]
        topic.append(
            make_df(
                spark,
                MESSAGE_SCHEMA,
                [(0, minute, times[0], VIEW), (0, minute + 2, times[2], VIEW)],
            )
        )
        request_rows = [
            (minute, times[1], "Books", None),
            (minute + 1, times[2], None, "u"),
            (minute + 2, times[1], "x", "u"),
        ]
        make_df(spark, SCHEMAS["lookup_requests"], request_rows).write.mode(
            "append"
        ).parquet(requests_dir)
        requests = stream_parquet(spark, requests_dir, SCHEMAS["lookup_requests"])
        start_live_searches(
            named_warehouse, topic, requests, interval=None
        ).awaitTermination()

    responses = named_warehouse.search_answers.read().select("request_id", "pv")
    assert_same_rows(
        responses, [(0, 1), (1, 2), (2, None), (10, 3), (11, 4), (12, None)]
    )


def test_search_results_are_independent_of_batch_boundaries(
    spark, awkward_dir, topic, tmp_path
):
    data = Dataset(spark, awkward_dir)
    requests_dir = str(tmp_path / "requests")
    data.store_names()
    data.warehouse.category_behavior_sum.replace(
        count_category_behaviors(data.clean, data.categories)
    )
    data.warehouse.user_behavior_count_score.replace(
        rfm.compute_scored_counts(data.clean, data.categories)
    )
    batches = [[], *split_in_three(awkward_shop.behavior_topic())], [
        *split_in_three(awkward_shop.lookup_requests()),
        [],
    ]
    for batch_index, (messages, request_rows) in enumerate(zip(*batches, strict=True)):
        topic.append(make_df(spark, MESSAGE_SCHEMA, messages))
        make_df(spark, SCHEMAS["lookup_requests"], request_rows).write.mode(
            "append"
        ).parquet(requests_dir)
        requests = stream_parquet(spark, requests_dir, SCHEMAS["lookup_requests"])
        start_live_searches(
            data.warehouse, topic, requests, interval=None
        ).awaitTermination()
        if batch_index == 2:
            remove_last_commit(data.warehouse.checkpoint("searches"))
    assert_same_rows(
        data.warehouse.search_answers.read().drop("sent_micros"),
        run_duckdb(awkward_dir, STREAM_LIVE_LOOKUPS_SQL),
    )


def test_kafka_topic_parses_uri_and_maps_records_to_message_schema(spark):
    topic = open_topic("kafka://one:9092,two:9092/behaviors")
    assert topic == KafkaTopic("one:9092,two:9092", "behaviors")
    assert topic.source_options("latest")["startingOffsets"] == "latest"

    records = spark.sql(
        "SELECT 3 AS partition, 9L AS offset, now() AS timestamp, binary('é') AS value"
    )
    assert (
        topic.as_messages(records).schema.simpleString()
        == make_df(spark, MESSAGE_SCHEMA, []).schema.simpleString()
    )
    assert rows(topic.as_messages(records).drop("msg_time")) == [(3, 9, "é")]
    with pytest.raises(ValueError, match="kafka://brokers/topic"):
        open_topic("kafka://one:9092")


def test_backlog_reads_only_unconsumed_offsets(spark, topic, tmp_path):
    messages = [
        (partition, offset, awkward_shop.LIVE_START, VIEW)
        for partition in range(3)
        for offset in (5, 2**33)
    ]
    topic.append(make_df(spark, MESSAGE_SCHEMA, messages))
    position = ConsumerPosition(str(tmp_path / "checkpoint"), 7, {0: 5, 1: 2**33})
    backlog = topic.backlog(spark, position).select("msg_partition", "msg_offset")
    assert_same_rows(backlog, [(0, 2**33), (2, 5), (2, 2**33)])

    end_offsets = '{"behaviors":{"2":40,"0":6,"1":8589934593}}'
    write_lines(
        tmp_path / "checkpoint" / "offsets" / "7",
        ["v1", '{"batchWatermarkMs":0}', end_offsets],
    )
    options = KafkaTopic("one:9092", "behaviors").backlog_options(spark, position)
    assert "subscribe" not in options
    assert (options["assign"], options["startingOffsets"]) == (
        '{"behaviors": [0, 1, 2]}',
        end_offsets,
    )


def test_job_can_start_on_empty_topic(spark, named_warehouse, topic):
    for _ in range(2):
        query = start_live_job(
            named_warehouse, topic, [counters.count_both], start="latest", interval=None
        )
        query.awaitTermination()
        topic.append(
            make_df(spark, MESSAGE_SCHEMA, [(0, 0, awkward_shop.LIVE_START, VIEW)])
        )
    assert rows(named_warehouse.user_increments.read().drop("hour_second")) == [
        ("u", 1, 0, 0, 0)
    ]


def test_streams_topic_with_comma_in_path(spark, tmp_path):
    topic = FolderTopic(str(tmp_path / "views, carts"))
    batch_sizes = []
    spark.range(3).toDF("msg_offset").write.parquet(topic.path)
    checkpoint_dir = str(tmp_path / "checkpoint")
    stream = topic.stream(spark, "earliest", checkpoint_dir)
    writer = stream.writeStream.foreachBatch(
        lambda batch_df, _: batch_sizes.append(batch_df.count())
    )
    writer.trigger(availableNow=True).start(
        checkpointLocation=checkpoint_dir
    ).awaitTermination()
    assert batch_sizes == [3]
