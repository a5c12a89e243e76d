from __future__ import annotations

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from shoptrail.llm import frames, queries
from shoptrail.llm.exact_dedup import DedupStream, drop_exact_duplicates, sha256
from shoptrail.sources.scratch import materialize
from shoptrail.sources.tables import Table
from tests.llm.corpus import assert_keeps_other_columns, documents, edge_case_documents
from tests.llm.statements import run_duckdb
from tests.support import assert_same_rows, make_df

INPUT_BATCHES = [
    [(5, "aa"), (1, "bb"), (2, None)],
    [(9, "aa"), (3, "bb"), (4, "Aa")],
    [(7, "aa"), (6, ""), (8, "aa ")],
]
EXPECTED_DECISIONS = [
    (5, 9, 3),
    (9, 9, 3),
    (7, 9, 3),
    (1, 3, 2),
    (3, 3, 2),
    (2, 6, 2),
    (6, 6, 2),
    (4, 4, 1),
    (8, 8, 1),
]


def write_source_batch(stream: DedupStream, records: list[tuple]) -> None:
    make_df(stream.spark, "doc_id bigint, text string", records).coalesce(1).write.mode(
        "append"
    ).parquet(stream.source)


@pytest.mark.parametrize("digest", [sha256, F.length], ids=["sha256", "colliding"])
def test_finds_duplicates_across_batches_and_crash_recovery_with_any_digest(
    spark, tmp_path, monkeypatch, digest
):
    stream = DedupStream(
        spark, str(tmp_path / "100% new"), str(tmp_path / "state"), digest
    )
    original_append = Table.append

    def append_and_crash(*args):
        original_append(*args)
        raise RuntimeError("made-up crash")

    write_source_batch(stream, INPUT_BATCHES[0])
    stream.catch_up()
    write_source_batch(stream, INPUT_BATCHES[1])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up crash"
    ):
        patch.setattr(Table, "append", append_and_crash)
        stream.catch_up()
    write_source_batch(stream, INPUT_BATCHES[2])

    decisions_df = stream.catch_up().decisions()
    assert_same_rows(
        decisions_df.select("doc_id", "keep_id", "group_size"), EXPECTED_DECISIONS
    )
    assert_same_rows(decisions_df.filter("keep_id = 9").select("holder_id"), [(5,)] * 3)


def test_state_store_uses_rocksdb_and_excludes_document_text(spark, tmp_path):
    stream = DedupStream(spark, str(tmp_path / "in"), str(tmp_path / "state"))
    write_source_batch(stream, [(1, "a made-up sentence"), (2, "a made-up sentence")])
    query = stream.start(interval=None)
    query.awaitTermination()
    assert any(
        name.startswith("rocksdb")
        for name in query.lastProgress["stateOperators"][0]["customMetrics"]
    )
    (state_row,) = (
        spark.read.format("statestore").load(f"{stream.folder}/checkpoint").collect()
    )
    assert "sentence" not in str(state_row) and ".parquet" in str(state_row)
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_handles_edge_cases_without_broadcast_joins(
    spark, tmp_path, monkeypatch, without_broadcasts
):
    monkeypatch.setattr(frames, "BROADCAST_ROWS", 0)
    edge_case_documents(spark).write.parquet(str(tmp_path / "in"))
    deduped_df = (
        DedupStream(spark, str(tmp_path / "in"), str(tmp_path / "state"))
        .catch_up()
        .kept_documents()
    )
    doc_ids = [row["doc_id"] for row in assert_keeps_other_columns(deduped_df)]
    assert sorted(doc_ids, key=str) == sorted(
        [2, 3, 4, 5, 6, 6, 7, None, -(2**63), 2**63 - 1], key=str
    )


def test_streams_materialized_table_in_place_unless_transformed(spark):
    materialized_df = materialize(documents(spark, ["a", "A", "a", "b"]))
    deduped_df = drop_exact_duplicates(materialized_df)
    assert set(materialized_df.inputFiles()) <= set(deduped_df.inputFiles())
    assert_same_rows(deduped_df.select("doc_id"), [(1,), (2,), (3,)])
    assert_same_rows(
        drop_exact_duplicates(
            materialized_df.withColumn("text", F.lower("text"))
        ).select("doc_id"),
        [(2,), (3,)],
    )
    assert_same_rows(
        drop_exact_duplicates(materialized_df.filter("doc_id < 2")).select("doc_id"),
        [(0,), (1,)],
    )


def test_handles_empty_input(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "in"))
    stream = DedupStream(
        spark, str(tmp_path / "in"), str(tmp_path / "state")
    ).catch_up()
    assert stream.decisions().collect() == stream.kept_documents().collect() == []


def test_query_matches_reference_sql(spark, sample_dir):
    assert_same_rows(
        queries.exact_duplicates(spark, sample_dir),
        run_duckdb(sample_dir, queries.EXACT_COPIES_SQL),
    )
