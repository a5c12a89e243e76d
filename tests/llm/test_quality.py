from __future__ import annotations

import numpy as np

from shoptrail.llm import quality, queries
from shoptrail.llm.additive_model import fit_additive_model
from shoptrail.llm.quality import score_quality, train_quality_model
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_keeps_other_columns,
    documents,
    edge_case_documents,
    random_text,
)
from tests.support import make_df, rows

LABEL_SCHEMA = "doc_id bigint, quality int"


def test_additive_model_learns_non_monotonic_shape_function():
    features = np.random.default_rng(0).uniform(-1, 1, (4_000, 3))
    labels = (np.abs(features[:, 1]) < 0.5).astype(float)
    model = fit_additive_model(features[:3_000], labels[:3_000], pairs=0)
    assert np.mean((model.predict(features[3_000:]) > 0.5) == labels[3_000:]) > 0.97
    assert np.ptp(model.tables[1,]) > 10 * np.ptp(model.tables[0,])


def test_additive_model_detects_pairwise_interaction_without_main_effects():
    features = np.random.default_rng(0).uniform(-1, 1, (4_000, 5))
    labels = (features[:, 1] * features[:, 3] > 0).astype(float)
    main_effects_model, interaction_model = (
        fit_additive_model(features[:3_000], labels[:3_000], pairs=num_pairs)
        for num_pairs in (0, 1)
    )
    assert (1, 3) in interaction_model.tables
    assert (
        np.mean((main_effects_model.predict(features[3_000:]) > 0.5) == labels[3_000:])
        < 0.6
    )
    assert (
        np.mean((interaction_model.predict(features[3_000:]) > 0.5) == labels[3_000:])
        > 0.95
    )


def test_model_trained_on_bounded_sample_detects_low_quality_text(spark, monkeypatch):
    # Low-quality examples are generated by corrupting clean text.
    transforms = [
        str,
        str,
        lambda text: text.upper().replace(" ", "!! "),
        lambda text: text[:40] * 12,
    ]
    docs = documents(
        spark, [transforms[n % 4](random_text(n, 30 + n % 90)) for n in range(800)]
    )
    sample_sizes = []
    monkeypatch.setattr(
        quality,
        "fit_additive_model",
        lambda x, y: sample_sizes.append(len(y)) or fit_additive_model(x, y),
    )
    model = train_quality_model(
        docs,
        make_df(spark, LABEL_SCHEMA, [(n, int(n % 4 < 2)) for n in range(600)]),
        max_examples=200,
    )
    assert 150 < sample_sizes[0] <= 200
    scores = rows(
        score_quality(docs.filter("doc_id >= 600"), model).select("doc_id", "score")
    )
    assert all((score > 0.5) == (doc_id % 4 < 2) for doc_id, score in scores)


def test_handles_edge_case_rows_and_labels(spark):
    docs = edge_case_documents(spark)
    labels_df = make_df(
        spark,
        LABEL_SCHEMA,
        [(1, 0), (2, 0), (3, None), (4, 1), (5, 1), (5, 1), (6, 7), (None, 0), (99, 1)],
    )
    records = assert_keeps_other_columns(
        score_quality(docs, train_quality_model(docs, labels_df)), ["score"]
    )
    scores = {row["doc_id"]: row["score"] for row in records}
    assert len(records) == len(EDGE_CASE_ROWS) and all(
        0 <= row["score"] <= 1 for row in records
    )
    assert scores[1] == scores[2] == scores[3] < 0.5 < scores[4]


def test_handles_empty_input_and_single_class_labels(spark):
    empty_df = documents(spark, [])
    docs = documents(spark, ["some words", "more of them"])
    untrained_model = train_quality_model(empty_df, make_df(spark, LABEL_SCHEMA, []))
    assert score_quality(empty_df, untrained_model).collect() == []
    assert rows(score_quality(docs, untrained_model).select("score")) == [
        (0.5,),
        (0.5,),
    ]
    assert (
        score_quality(
            docs,
            train_quality_model(docs, make_df(spark, LABEL_SCHEMA, [(0, 1), (1, 1)])),
        )
        .first()
        .score
        > 0.8
    )


def test_query_per_class_recall_on_held_out_documents(spark, sample_dir):
    held_out_df = queries.quality_scores(spark, sample_dir).filter("held_out")
    labels_df = queries.read_table(spark, sample_dir, "labels")
    pairs = rows(held_out_df.join(labels_df, "doc_id").select("quality", "predicted"))
    for label in (0, 1):
        assert (
            np.mean(
                [
                    predicted == label
                    for expected, predicted in pairs
                    if expected == label
                ]
            )
            >= 0.85
        )
