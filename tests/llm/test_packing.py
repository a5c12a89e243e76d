from __future__ import annotations

import base64
from collections import defaultdict
from itertools import accumulate
from random import Random

import pytest
from pyspark.sql import functions as F

from shoptrail.llm import queries
from shoptrail.llm.frames import text_or_empty
from shoptrail.llm.packing import (
    attention_costs,
    best_fit_decreasing,
    materialize_sequences,
    pack_documents,
)
from shoptrail.llm.tokens import Tokenizer
from tests.llm.corpus import EDGE_CASE_ROWS, documents, edge_case_documents
from tests.support import to_multiset, rows


@pytest.fixture(scope="module")
def bytewise(tmp_path_factory) -> Tokenizer:
    """Return a byte-level tokenizer with no merges, where each byte's token ID is its value."""
    vocab_path = tmp_path_factory.mktemp("vocabulary") / "bytes.tiktoken"
    vocab_path.write_text(
        "".join(
            f"{base64.b64encode(bytes([byte])).decode()} {byte}\n"
            for byte in range(256)
        )
    )
    return Tokenizer(str(vocab_path))


def fill_rate(placements: list, capacities) -> float:
    """Assert that pieces are contiguous in the smallest sequence that fits, and return the fraction of capacity used."""
    sequences = defaultdict(list)
    for piece in placements:
        if piece.length:
            sequences[piece.sequence_id, piece.capacity].append(
                (piece.offset, piece.length)
            )
    assert len({sequence_id for sequence_id, _ in sequences}) == len(sequences)
    for (_, capacity), pieces in sequences.items():
        offsets, lengths = zip(*sorted(pieces), strict=True)
        assert list(offsets) == [0, *accumulate(lengths[:-1])]
        assert capacity == min(size for size in capacities if size >= sum(lengths))
    return sum(piece.length for piece in placements) / sum(
        capacity for _, capacity in sequences
    )


def test_best_fit_selects_tightest_bin_and_shrinks_bins_to_fit():
    assert best_fit_decreasing([7, 4, 4, 2], {10: 10}) == (
        [0, 1, 1, 1],
        [0, 0, 4, 8],
        [10, 10],
    )
    assert best_fit_decreasing([6, 5, 4], {6: 7, 10: 10}) == (
        [0, 1, 0],
        [0, 0, 6],
        [10, 6],
    )


def test_new_bin_uses_capacity_with_lowest_cost_per_token():
    assert best_fit_decreasing([4, 4], {4: 4, 8: 9})[2] == [4, 4]
    assert best_fit_decreasing([4, 4], {4: 4, 8: 7})[2] == [8]
    assert best_fit_decreasing([3, 3, 2], {4: 4, 8: 9})[2] == [8]


def test_mixed_capacities_cost_less_than_max_capacity_only():
    rng = Random(0)
    lengths = sorted(
        (min(int(rng.lognormvariate(6, 1)) + 1, 8_192) for _ in range(3_000)),
        reverse=True,
    )
    costs = attention_costs(queries.SEQUENCE_LENGTHS)
    mixed_cost, max_only_cost = (
        sum(map(costs.get, best_fit_decreasing(lengths, bin_costs)[2]))
        for bin_costs in (costs, attention_costs([8_192]))
    )
    assert mixed_cost < 0.9 * max_only_cost


def test_sharded_packing_has_high_fill_rate_and_is_deterministic(spark):
    docs = documents(spark, ["x"] * 3_000)
    length = F.pmod(F.xxhash64("doc_id"), F.lit(300))
    placements = pack_documents(
        docs, length, attention_costs([64, 128, 256]), lane_pieces=500
    ).collect()
    assert fill_rate(placements, [64, 128, 256]) > 0.97
    assert (
        sum(piece.length for piece in placements) == docs.agg(F.sum(length)).first()[0]
    )
    assert to_multiset(placements) == to_multiset(
        pack_documents(
            docs.repartition(7),
            length,
            attention_costs([64, 128, 256]),
            lane_pieces=500,
        )
    )


def test_large_duplicate_group_is_numbered_across_multiple_tasks(spark):
    docs = spark.range(50_000).select(
        F.lit(None).cast("long").alias("doc_id"), F.lit("same").alias("text")
    )
    placements_df = pack_documents(docs, F.lit(3), {64: 64})
    assert sorted(rows(placements_df.select("copy"))) == list(zip(range(50_000)))
    task_counts_df = (
        spark.read.parquet(*placements_df.inputFiles())
        .groupBy("_metadata.file_path")
        .count()
    )
    assert task_counts_df.agg(F.max("count")).first()[0] < 25_000


def test_edge_case_rows_round_trip_through_packed_sequences(spark, bytewise):
    docs = edge_case_documents(spark)
    placements_df = pack_documents(
        docs, bytewise.count(text_or_empty()), attention_costs([512, 65_536])
    )
    sequences = {
        sequence_id: tokens
        for sequence_id, tokens, *_ in rows(
            materialize_sequences(placements_df, docs, bytewise.encode, -1)
        )
    }
    tokens_by_doc = defaultdict(list)
    for piece in placements_df.orderBy("start").collect():
        tokens = (
            sequences[piece.sequence_id][piece.offset :][: piece.length]
            if piece.length
            else []
        )
        tokens_by_doc[piece.doc_id, piece.text_hash, piece.copy] += tokens
    actual = [(doc_id, tuple(tokens)) for (doc_id, *_), tokens in tokens_by_doc.items()]
    assert to_multiset(actual) == to_multiset(
        (n, (*text.encode(), 256) if text else ()) for n, text, *_ in EDGE_CASE_ROWS
    )
    assert {len(tokens) for tokens in sequences.values()} <= {512, 65_536}


def test_handles_empty_input_and_rejects_empty_capacities(spark):
    assert pack_documents(documents(spark, []), F.lit(1), {8: 8}).collect() == []
    with pytest.raises(ValueError, match="at least one"):
        pack_documents(documents(spark, []), F.lit(1), {})


def test_query_packs_all_documents_with_high_fill_rate(spark, sample_dir):
    placements = queries.packed_pieces(spark, sample_dir).collect()
    assert (
        len({piece.doc_id for piece in placements})
        == queries.read_table(spark, sample_dir).count()
    )
    assert fill_rate(placements, queries.SEQUENCE_LENGTHS) > 0.98
