from __future__ import annotations

from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pytest

from shoptrail.llm import jaccard_join, queries, voronoi
from shoptrail.llm.jaccard_join import (
    drop_near_duplicates,
    find_similar_pairs,
    with_similarity_components,
)
from shoptrail.llm.shingles import SimilarityConfig
from tests.llm.corpus import (
    assert_keeps_other_columns,
    documents,
    replace_random_words,
    edge_case_documents,
    random_text,
    split_words,
)
from tests.llm.statements import run_duckdb
from tests.support import assert_same_rows, rows


def shingle_set(text: str | None, width: int) -> frozenset:
    words = [word.encode().lower() for word in split_words(text)]
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def brute_force_links(
    shingle_sets: list[frozenset], threshold: float
) -> dict[tuple[int, int], float]:
    min_similarity = Fraction(str(threshold))
    overlaps = (
        (a, b, len(x & y), len(x | y))
        for (a, x), (b, y) in combinations(enumerate(shingle_sets), 2)
        if x and y
    )
    return {
        (a, b): intersection / union
        for a, b, intersection, union in overlaps
        if intersection >= min_similarity * union
    }


def expected_component_labels(num_nodes: int, edges) -> list[int]:
    labels = list(range(num_nodes))
    for a, b in edges:
        low, high = sorted((labels[a], labels[b]))
        labels = (
            [low if label == high else label for label in labels]
            if low < high
            else labels
        )
    return labels


def make_near_duplicate_texts(seed: int) -> list[str | None]:
    """Generate near-duplicates of varying similarity, a chain of cumulative edits, and two clusters sharing half their text."""
    rng, passage = Random(seed), random_text(1, 90)
    base_texts = [
        random_text(2, 150),
        f"{passage} {random_text(3, 25)}",
        f"{passage} {random_text(4, 25)}",
        f"{random_text(3, 25)} {random_text(4, 25)}",
    ]
    texts = [
        replace_random_words(base_text, rng.randint(0, 3), rng)
        for base_text in base_texts
        for _ in range(30)
    ]
    edit_chain = [random_text(5, 120)]
    for _ in range(30):
        edit_chain.append(replace_random_words(edit_chain[-1], 1, rng))
    parts = [random_text(20 + part, 12) for part in range(8)]
    texts += edit_chain + [
        " ".join(sorted(rng.sample(parts, rng.randint(2, 7)))) for _ in range(120)
    ]
    texts += [f"{passage} {random_text(100 + n, 60)}" for n in range(10)] + [
        "a b",
        "A\tB",
        "É",
        "é",
        "",
        None,
        " ",
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("words", "threshold", "capacity"), [(3, 0.9, 256), (3, 0.9, 8), (5, 0.8, 8)]
)
def test_components_match_brute_force(
    spark, without_broadcasts, words, threshold, capacity
):
    texts = make_near_duplicate_texts(words)
    shingle_sets = [shingle_set(text, words) for text in texts]
    components_df = with_similarity_components(
        documents(spark, texts), SimilarityConfig(words, threshold), capacity
    )
    labels = expected_component_labels(
        len(shingle_sets), brute_force_links(shingle_sets, threshold)
    )
    assert_same_rows(
        components_df.select("doc_id", "n_shingles", "component_id"),
        zip(range(len(shingle_sets)), map(len, shingle_sets), labels),
    )


def test_lists_each_similar_pair_of_representatives_once(spark):
    texts = make_near_duplicate_texts(0)
    shingle_sets = [shingle_set(text, 3) for text in texts]
    pairs_df, members_df = find_similar_pairs(
        documents(spark, texts), SimilarityConfig(3, 0.85), capacity=12
    )
    assert_same_rows(
        members_df,
        [
            (n, shingle_sets.index(shingles))
            for n, shingles in enumerate(shingle_sets)
            if shingles
        ],
    )
    representative_sets = [
        shingles if shingle_sets.index(shingles) == n else frozenset()
        for n, shingles in enumerate(shingle_sets)
    ]
    assert_same_rows(
        pairs_df,
        [
            (*pair, similarity)
            for pair, similarity in brute_force_links(representative_sets, 0.85).items()
        ],
    )


def join_in_task(
    shingle_sets: list[frozenset], threshold: float, spanning: bool
) -> set[tuple[int, int]]:
    flat_shingles = np.array(
        [shingle for shingles in shingle_sets for shingle in shingles]
    )
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    space = voronoi.JaccardSpace(flat_shingles, sizes, SimilarityConfig(1, threshold))
    edges = space.links(
        np.arange(len(shingle_sets)), np.arange(len(shingle_sets)), spanning
    )
    return {(min(a, b), max(a, b)) for a, b, _ in edges}


@pytest.mark.parametrize("seed", range(20))
def test_finds_all_edges_across_voronoi_cell_boundaries(seed):
    rng = Random(seed)
    threshold = (0.9, 0.8, 0.6, 1.0)[seed % 4]
    shingle_sets = [
        frozenset(range(start, start + rng.randint(20, 30)))
        for start in rng.choices(range(60), k=120)
    ]
    expected = brute_force_links(shingle_sets, threshold)
    assert join_in_task(shingle_sets, threshold, spanning=False) == set(expected)
    assert expected_component_labels(
        120, join_in_task(shingle_sets, threshold, spanning=True)
    ) == expected_component_labels(120, expected)


def test_large_near_duplicate_cluster_yields_spanning_tree():
    shingle_sets = [frozenset([*range(100), -1 - n]) for n in range(2_000)]
    edges = join_in_task(shingle_sets, 0.9, spanning=True)
    assert len(edges) == 1_999 and set(expected_component_labels(2_000, edges)) == {0}


def test_large_sparse_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    # At this length, copies with two edits match only if they share an edit position. Copies with four rarely match.
    rng, base_text = Random(0), random_text(1, 180)
    texts = [
        replace_random_words(base_text, 2 + 2 * (n % 2), rng) for n in range(8_000)
    ]
    original_with_shingles = jaccard_join._RegionJoin._with_shingles
    fetch_counts = []

    def spy_with_shingles(region_join, members_df):
        fetch_counts.append(members_df.count())
        return original_with_shingles(region_join, members_df)

    monkeypatch.setattr(jaccard_join._RegionJoin, "_with_shingles", spy_with_shingles)
    components_df = with_similarity_components(
        documents(spark, texts), SimilarityConfig(3, 0.9)
    )
    assert (
        components_df.filter("doc_id % 2 = 0").select("component_id").distinct().count()
        == 1
    )
    # Comparing all pairs of blocks would fetch each document more than 60 times.
    assert sum(fetch_counts) < 5 * len(texts)


def test_similarity_threshold_is_inclusive_lower_bound(spark):
    text_specs = [("a", 90), ("a", 100), ("b", 89), ("b", 100)]
    texts = [
        " ".join(f"{prefix}{n}" for n in range(size)) for prefix, size in text_specs
    ]
    deduped_df = drop_near_duplicates(documents(spark, texts), SimilarityConfig(1, 0.9))
    assert sorted(rows(deduped_df.select("doc_id"))) == [(0,), (2,), (3,)]


def test_handles_edge_cases_and_empty_input(spark):
    records = assert_keeps_other_columns(
        with_similarity_components(edge_case_documents(spark)),
        ["n_shingles", "component_id"],
    )
    assert all(row["component_id"] == row["doc_id"] for row in records)
    assert sorted(row["n_shingles"] for row in records) == [
        0,
        0,
        0,
        1,
        2,
        *[56] * 6,
        119_996,
    ]
    assert with_similarity_components(documents(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, sample_dir):
    assert_same_rows(
        queries.near_duplicate_components(spark, sample_dir),
        run_duckdb(sample_dir, queries.NEAR_COPY_COMPONENTS_SQL),
    )
