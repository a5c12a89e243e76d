from __future__ import annotations

import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest

from shoptrail.llm import queries
from shoptrail.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_keeps_other_columns,
    documents,
    edge_case_documents,
)
from tests.support import to_multiset, rows

SOURCES = ["hot"] * 6 + ["warm"] * 3 + [None]


def assert_balanced_and_contiguous(
    assignments: list[tuple[int, int]], shards: int
) -> None:
    sizes = Counter(shard for shard, _ in assignments)
    assert {sizes[shard] for shard in range(shards)} <= {
        len(assignments) // shards,
        len(assignments) // shards + 1,
    }
    assert sorted(assignments) == [
        (shard, slot) for shard in range(shards) for slot in range(sizes[shard])
    ]


def test_shards_and_slot_ranges_preserve_source_proportions(spark):
    assignments = rows(
        assign_shards(documents(spark, ["x"] * 2_003, SOURCES), 7).select(
            "shard", "slot", "source"
        )
    )
    assert_balanced_and_contiguous([row[:2] for row in assignments], 7)
    ordered_sources = [source for *_, source in sorted(assignments)]
    groups = [
        [source for shard, _, source in assignments if shard == shard_id]
        for shard_id in range(7)
    ]
    for group in groups + [
        ordered_sources[start : start + 50] for start in range(0, 1_950, 13)
    ]:
        assert all(
            abs(group.count(name) - len(group) * SOURCES.count(name) / 10) < 2
            for name in SOURCES
        )


def test_single_row_sources_are_distributed_across_shards(spark):
    sources = [name for i in range(300) for name in ("hot", f"tiny {i}")]
    sharded_df = assign_shards(documents(spark, ["x"] * 600, sources), 4)
    assert all(
        55 <= count <= 95
        for count in to_multiset(
            sharded_df.filter("source = 'hot'").select("shard")
        ).values()
    )


def test_assignment_depends_on_seed_but_not_partitioning(spark):
    docs_df = documents(spark, ["x"] * 200, SOURCES)
    assert to_multiset(assign_shards(docs_df, 3)) == to_multiset(
        assign_shards(docs_df.repartition(5), 3)
    )
    assert to_multiset(assign_shards(docs_df, 3)) != to_multiset(
        assign_shards(docs_df, 3, seed=1)
    )


def test_shard_files_are_sorted_by_slot(spark, tmp_path):
    write_shards(
        assign_shards(documents(spark, map(str, range(90)), SOURCES), 3),
        str(tmp_path / "out"),
    )
    files = sorted((tmp_path / "out" / "shard=1").glob("*.parquet"))
    assert [
        slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
    ] == list(range(30))


def test_handles_edge_cases_and_empty_input(spark):
    sharded_rows = assert_keeps_other_columns(
        assign_shards(edge_case_documents(spark), 40), ["shard", "slot"]
    )
    assert len(sharded_rows) == len(EDGE_CASE_ROWS)
    assert_balanced_and_contiguous(
        [(row["shard"], row["slot"]) for row in sharded_rows], 40
    )
    assert assign_shards(documents(spark, []), 3).collect() == []
    with pytest.raises(ValueError, match="one shard"):
        assign_shards(documents(spark, []), 0)


def test_manifest_lists_every_document_with_size_and_checksum(spark, sample_dir):
    texts = {
        doc_id: text.encode()
        for doc_id, text, *_ in rows(queries.read_table(spark, sample_dir))
    }
    manifest = rows(queries.stratified_shards(spark, sample_dir))
    assert {row[:3] for row in manifest} == {
        (n, len(text) + 16, zlib.crc32(text)) for n, text in texts.items()
    }
    assert_balanced_and_contiguous([row[4:6] for row in manifest], 40)
