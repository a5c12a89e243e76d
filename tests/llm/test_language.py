from __future__ import annotations

import numpy as np
import pytest

from shoptrail.llm import queries
from shoptrail.llm.language import (
    identify_languages,
    hash_subwords,
    train_language_model,
)
from tests.llm.corpus import (
    SCHEMA,
    assert_keeps_other_columns,
    documents,
    edge_case_documents,
    random_text,
)
from tests.support import make_df, rows

# Synthetic languages. The first two share most of their letters.
ALPHABETS = {"aa": "abcdefgh", "bb": "cdefghij", "cc": "абвгдежз"}


@pytest.fixture(scope="module")
def labelled(spark):
    languages = ["aa"] * 700 + ["bb"] * 200 + ["cc"] * 100
    return make_df(
        spark,
        SCHEMA,
        [
            (n, random_text(n, 40, ALPHABETS[lang]), lang, "web")
            for n, lang in enumerate(languages)
        ],
    )


@pytest.fixture(scope="module")
def model(labelled):
    return train_language_model(labelled, max_examples=600)


def test_subwords_respect_word_boundaries_and_ignore_case_and_non_letters():
    def get_sorted_hashes(text: str) -> list[int]:
        return sorted(np.concatenate(list(hash_subwords(text))))

    assert get_sorted_hashes("Ab, 12 ÇÉ𝒜!") == sorted(
        get_sorted_hashes("ab") + get_sorted_hashes("çé𝒜")
    )
    assert [len(get_sorted_hashes(word)) for word in ("1", "a", "ab", "abc")] == [
        0,
        3,
        6,
        9,
    ]


def test_unseen_texts_are_identified_and_accepted(model):
    for language, alphabet in ALPHABETS.items():
        predictions = [
            model.predict(random_text(-1 - n, 30, alphabet))
            for n in range(5_000, 5_050)
        ]
        assert {(predicted, accepted) for predicted, _, accepted in predictions} == {
            (language, True)
        }


def test_scores_are_calibrated_and_low_confidence_predictions_are_rejected(model):
    examples = [
        (lang, random_text(n, 1, ALPHABETS[lang]))
        for n in range(5_000, 5_400)
        for lang in ("aa", "bb")
    ]
    results = np.array(
        [
            (predicted == lang, *rest)
            for lang, word in examples
            for predicted, *rest in [model.predict(word)]
        ]
    )
    correct, scores, accepted = results.T
    assert abs(correct.mean() - scores.mean()) < 0.1
    assert correct[accepted == 1].mean() > 0.97 > correct[accepted == 0].mean()
    assert not model.predict(random_text(1, 200, "αβγδεζηθ"))[2]


def test_prediction_is_not_biased_toward_start_of_long_text(model):
    assert (
        model.predict(
            random_text(1, 60_000, ALPHABETS["aa"])
            + random_text(2, 300_000, ALPHABETS["bb"])
        )[0]
        == "bb"
    )


def test_training_is_independent_of_partitioning(labelled, model):
    assert np.array_equal(
        train_language_model(labelled.repartition(5), max_examples=600).logits,
        model.logits,
    )


def test_handles_edge_cases_and_empty_input(spark):
    docs = edge_case_documents(spark)
    predictions_df = identify_languages(docs, train_language_model(docs, steps=50))
    for row in assert_keeps_other_columns(
        predictions_df, ["lang_pred", "score", "accepted"]
    ):
        assert row["lang_pred"] in (
            ["und"] if row["doc_id"] in (1, 2, 3) else ["en", "de", "fr"]
        )
        assert 0 <= row["score"] <= 1
    untrained_model = train_language_model(documents(spark, []))
    assert untrained_model.predict("some words") == ("und", 0.0, False)
    assert identify_languages(documents(spark, []), untrained_model).collect() == []


def test_query_accuracy_on_held_out_documents(spark, sample_dir):
    held_out_df = queries.predicted_languages(spark, sample_dir).filter("held_out")
    pairs = rows(
        held_out_df.join(queries.read_table(spark, sample_dir), "doc_id").select(
            "lang", "lang_pred"
        )
    )
    assert len(pairs) > 250
    assert np.mean([expected == predicted for expected, predicted in pairs]) >= 0.99
