"""Tests for table storage: overwrites, idempotent appends, compaction and failed writes."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from shoptrail.sources import tables
from shoptrail.sources.folders import entry_names
from shoptrail.sources.scratch import materialize
from shoptrail.sources.tables import Table
from tests.support import assert_same_rows, make_df, rows

SCHEMA = "name string, total bigint"


@pytest.fixture
def counters(spark, tmp_path) -> Table:
    return Table(
        spark,
        str(tmp_path / "a, b"),
        SCHEMA,
        key=["name"],
        merge={"total": F.sum},
        compact_after=2,
    )


def test_unwritten_table_reads_as_empty(counters):
    assert not counters.exists()
    assert counters.read().columns == ["name", "total"]
    assert rows(counters.read()) == []


def test_replacing_table_from_itself_preserves_reader_snapshot(spark, counters):
    snapshot = counters.replace(make_df(spark, SCHEMA, [("a", 1)]))
    counters.replace(counters.read().withColumn("total", F.col("total") + 1))
    assert rows(counters.read()) == [("a", 2)]
    assert rows(snapshot) == [("a", 1)]


def test_append_merges_by_key_and_is_idempotent_per_label(spark, counters):
    counters.replace(make_df(spark, SCHEMA, [("a", 1)]))
    for _ in range(2):
        counters.append(
            make_df(spark, SCHEMA, [("a", 2), ("b", 3), ("b", 4)]), "batch_0"
        )
    assert_same_rows(counters.read(), [("a", 3), ("b", 7)])


def test_failed_write_leaves_table_unchanged_and_can_be_retried(spark, counters):
    counters.replace(make_df(spark, SCHEMA, [("a", 1)]))
    failing_df = spark.range(8).select(
        F.lit("a").alias("name"), F.raise_error("lost").cast("long").alias("total")
    )
    for write in (counters.replace, counters.append):
        with pytest.raises(SparkRuntimeException, match="lost"):
            write(failing_df, "batch_0")
    assert rows(counters.read()) == [("a", 1)]
    counters.append(make_df(spark, SCHEMA, [("a", 2)]), "batch_0")
    assert rows(counters.read()) == [("a", 3)]


def test_write_without_success_marker_is_ignored(spark, counters):
    counters.append(make_df(spark, SCHEMA, [("a", 1)]), "batch_0")
    (marker,) = Path(counters.path).rglob("_SUCCESS")
    marker.unlink()
    assert not counters.exists()


def test_appends_are_compacted_and_remain_idempotent(spark, counters):
    for batch_id in [*range(6), 5, 0]:
        counters.append(
            make_df(spark, SCHEMA, [("a", 1), (f"only {batch_id}", 1)]),
            f"batch_{batch_id}",
        )
    assert_same_rows(
        counters.read(), [("a", 6), *((f"only {batch_id}", 1) for batch_id in range(6))]
    )
    assert len(counters.writes()) == 3

    active_files = "".join(counters.read().inputFiles())
    obsolete_folders = counters.obsolete_folders()
    assert obsolete_folders
    assert not any(Path(folder).name in active_files for folder in obsolete_folders)


def test_append_listing_cost_does_not_grow_with_history(spark, tmp_path, monkeypatch):
    def count_listed_entries(history_length: int) -> int:
        table = Table(spark, str(tmp_path / str(history_length)), SCHEMA)
        for version in range(1, history_length):
            Path(
                table.path, tables._Write(version, version, 0, f"old_{version}").folder
            ).mkdir(parents=True)
        table.replace(make_df(spark, SCHEMA, [("a", 1)]))
        entries = []
        monkeypatch.setattr(
            tables,
            "entry_names",
            lambda *args: entries.extend(names := entry_names(*args)) or names,
        )
        table.append(make_df(spark, SCHEMA, [("b", 2)]), "new")
        return len(entries)

    assert count_listed_entries(2 * 128**2 + 300) <= count_listed_entries(300) + 10


def test_time_travel_across_directory_shards_and_compactions(
    spark, counters, monkeypatch
):
    monkeypatch.setattr(tables, "_SHELF", 2)
    for batch_id in range(6):
        counters.append(make_df(spark, SCHEMA, [("a", 1)]), f"batch_{batch_id}")
    assert [
        counters.read(counters.version(f"batch_{n}")).first().total for n in range(6)
    ] == [1, 2, 3, 4, 5, 6]
    with pytest.raises(FileNotFoundError):
        counters.read(counters.version() + 1)


def test_searched_table_files_have_disjoint_key_ranges(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    table = Table(
        session, str(tmp_path / "searched"), SCHEMA, key=["name"], searched=True
    )
    stored = table.replace(
        session.range(5_000).selectExpr("string(xxhash64(id)) AS name", "id AS total")
    )
    key_ranges = sorted(
        row[1:]
        for row in rows(
            stored.groupBy(F.input_file_name()).agg(F.min("name"), F.max("name"))
        )
    )
    assert len(key_ranges) == 8
    assert all(
        previous[1] < current[0]
        for previous, current in zip(key_ranges, key_ranges[1:])
    )


def test_concurrent_writer_raises_without_losing_appends(spark, counters, monkeypatch):
    # Simulate a race in which both writers pick the next version before either starts writing.
    monkeypatch.setattr(Table, "_next_number", lambda table: 1)
    counters.append(make_df(spark, SCHEMA, [("a", 1)]), "first")
    with pytest.raises(RuntimeError, match="one writer"):
        counters.append(make_df(spark, SCHEMA, [("a", 2)]), "second")
    assert rows(counters.read()) == [("a", 3)]


def test_rejects_path_traversal_in_label(spark, counters):
    with pytest.raises(ValueError, match="label"):
        counters.append(make_df(spark, SCHEMA, []), "../elsewhere")


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files
    assert all(spark.conf.get("spark.checkpoint.dir") in file for file in files)
