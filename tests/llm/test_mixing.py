from __future__ import annotations

from collections import Counter
from itertools import cycle
from random import Random

import pytest
from pyspark.sql import functions as F

from shoptrail.llm import queries
from shoptrail.llm.mixing import (
    apply_mixture,
    named_weights,
    plan_mixture,
    round_robin_weights,
    with_source_targets,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_keeps_other_columns,
    documents,
    edge_case_documents,
    split_words,
)
from tests.support import to_multiset, make_df, rows


def reference_targets(
    sizes: dict, weights: dict, budget: float, max_epochs: float
) -> dict:
    """Compute per-source targets by iteratively capping them and redistributing the excess."""
    targets, remaining = dict.fromkeys(sizes, 0.0), budget * sum(sizes.values())
    while remaining > 1e-9 and (
        uncapped := [
            source
            for source in sizes
            if weights[source] and targets[source] < max_epochs * sizes[source]
        ]
    ):
        budget_per_weight = remaining / sum(weights[source] for source in uncapped)
        targets |= {
            source: min(
                targets[source] + budget_per_weight * weights[source],
                max_epochs * sizes[source],
            )
            for source in uncapped
        }
        remaining = budget * sum(sizes.values()) - sum(targets.values())
    return targets


@pytest.mark.parametrize("budget", [0.3, 1.0, 1.5, 1.95, 3.0])
def test_targets_match_iterative_redistribution(spark, budget):
    rng = Random(budget)
    sizes = {f"s{n}": rng.choice([0, 10, 100, 5_000]) + n % 2 for n in range(12)}
    weights = {source: rng.choice([0, 0.1, 2, 5]) for source in sizes}
    sources_df = make_df(spark, "source string, source_size bigint", sizes.items())
    targets_df = with_source_targets(sources_df, named_weights(weights), budget, 2)
    assert dict(rows(targets_df.select("source", "target"))) == pytest.approx(
        reference_targets(sizes, weights, budget, 2)
    )


def test_full_epochs_precede_quality_weighted_partial_epoch(spark):
    docs = documents(spark, ["one two"] * 4_000)
    quality = F.when(F.col("doc_id") < 2_000, 3).otherwise(1)
    plan_df = plan_mixture(docs, F.lit(1), budget=2.1, quality=quality)
    counts = to_multiset(plan_df.select(F.col("doc_id") < 2_000, "repeats"))
    assert {repeats for _, repeats in counts} == {2, 3}
    assert counts[True, 3] + counts[False, 3] == 400
    assert 270 <= counts[True, 3] <= 325
    assert to_multiset(apply_mixture(plan_df).select("epoch")) == {
        (0,): 4_000,
        (1,): 4_000,
        (2,): 400,
    }
    assert to_multiset(plan_df) == to_multiset(
        plan_mixture(docs.repartition(3), F.lit(1), budget=2.1, quality=quality)
    )


def test_handles_edge_cases_and_empty_input(spark):
    quality = F.lit([None, float("nan"), -1.0, 2.0])[
        F.pmod("doc_id", F.lit(4)).cast("int")
    ]
    plan_df = plan_mixture(
        edge_case_documents(spark),
        round_robin_weights([5, 2, 1]),
        1.5,
        2,
        quality=quality,
    )
    records = assert_keeps_other_columns(
        plan_df, ["size", "source_size", "target", "repeats"]
    )
    sizes = {
        source: sum(
            len(split_words(row[1])) for row in EDGE_CASE_ROWS if row[3] == source
        )
        for source in ("", "a", "b", None)
    }
    targets = reference_targets(sizes, dict(zip(sizes, cycle([5, 2, 1]))), 1.5, 2)
    assert len(records) == len(EDGE_CASE_ROWS)
    for row in records:
        assert (row["size"], row["source_size"]) == (
            len(split_words(row["text"])),
            sizes[row["source"]],
        )
        assert row["target"] == pytest.approx(targets[row["source"]])
        assert 1 <= row["repeats"] <= 2
    assert apply_mixture(plan_mixture(documents(spark, []), F.lit(1))).collect() == []


def test_query_samples_each_source_within_half_a_document_of_target(spark, sample_dir):
    records = queries.source_mixture(spark, sample_dir).collect()
    sizes = Counter()
    sampled_sizes = Counter()
    max_doc_sizes = Counter()
    for row in records:
        sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
        max_doc_sizes[row.source] = max(max_doc_sizes[row.source], row.size)
    targets = reference_targets(
        sizes, dict(zip(sorted(sizes), cycle([5, 2, 1]))), 1.5, 2
    )
    assert all(
        row.taken <= 2 * row.size and row.target == pytest.approx(targets[row.source])
        for row in records
    )
    assert all(
        abs(sampled_sizes[source] - targets[source]) <= max_doc_sizes[source] / 2
        for source in sizes
    )
