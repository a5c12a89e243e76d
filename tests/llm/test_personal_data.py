"""Tests for PII detection and masking. All names, numbers, addresses and keys are synthetic."""

from __future__ import annotations

import hashlib
import re
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoptrail.llm import queries
from shoptrail.llm.personal_data import (
    default_tagger,
    find_personal_data,
    mask_spans,
    train_tagger,
)
from shoptrail.llm.personal_examples import generate_examples
from shoptrail.llm.personal_patterns import BASE_KINDS, Span, find_base_spans
from shoptrail.llm.semi_crf import Candidate, SemiMarkovCrf, compute_expected_counts
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_keeps_other_columns,
    documents,
    edge_case_documents,
    random_text,
)
from tests.support import rows


def reference_spans(text: str) -> list[Span]:
    """Find spans using a naive reference implementation of the strict patterns."""

    def extract_digits(match: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def passes_luhn(match: str) -> bool:
        return (
            sum(
                extract_digits(match)[::-2]
                + extract_digits(
                    "".join(str(2 * d) for d in extract_digits(match)[-2::-2])
                )
            )
            % 10
            == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda match: 14 <= len(extract_digits(match)) <= 19 and passes_luhn(match),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 10 <= len(extract_digits(match)) <= 15,
        ),
    }
    return [
        Span(kind, *m.span())
        for kind, (pattern, is_valid) in rules.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]


def test_base_spans_match_reference_implementation():
    rng = Random(1)
    fragments = [*"a@.- +_é(0٣", "255", "256", "1.2.", "4111 1111", "11111111", "b.c"]
    for _ in range(20_000):
        text = "".join(rng.choices(fragments, k=rng.randint(0, 14)))
        assert find_base_spans(text) == reference_spans(text), text


@pytest.mark.parametrize(
    ("text", "found"),
    [
        ("+1 (555) 010-0199", [Span("phone", 0, 17)]),
        ("12 + 345.678 - 901.234", []),
        ("+(1) 555 010 0199", []),
        ("+-+15550100199.", [Span("phone", 2, 14)]),
    ],
)
def test_strict_phone_pattern_requires_digit_after_plus(text, found):
    assert find_base_spans(text) == found


def test_scans_very_long_words_and_numbers_in_linear_time():
    text = f"{'a' * 300_000} {'7' * 300_000} {'0' * 9_000}1.2.3.4 x@y.z"
    assert [span[0] for span in default_tagger().find(text) if span[3]] == [
        "ip",
        "email",
    ]


def segmentations(length: int, spans: list[tuple[int, int]], start: int = 0):
    """Yield every segmentation of the tokens as a list of ``(start, end, label)``, using two entity labels."""
    if start == length:
        yield []
        return
    for end, label in [
        (start + 1, 0),
        *(
            (end, label)
            for span_start, end in spans
            if span_start == start
            for label in (1, 2)
        ),
    ]:
        yield from (
            [(start, end, label), *rest] for rest in segmentations(length, spans, end)
        )


@pytest.mark.parametrize("seed", range(5))
def test_viterbi_and_forward_backward_match_brute_force(seed):
    rng, length = np.random.default_rng(seed), 5
    spans = [
        (start, end)
        for end in range(1, length + 1)
        for start in range(max(end - 3, 0), end)
    ]
    scores = rng.normal(size=(len(spans), 2))
    transitions = rng.normal(size=(3, 3))

    def score_path(path) -> float:
        labels = [0, *(label for *_, label in path), 0]
        emission_score = sum(
            scores[spans.index((start, end)), label - 1]
            for start, end, label in path
            if label
        )
        return emission_score + transitions[labels[:-1], labels[1:]].sum()

    paths = list(segmentations(length, spans))
    crf = SemiMarkovCrf(
        {str(s): n for n, s in enumerate(spans, 1)},
        np.vstack([[0, 0], scores]),
        transitions,
    )
    best_path = crf.decode(length, [Candidate(*span, [str(span)]) for span in spans])
    assert best_path == [
        segment for segment in max(paths, key=score_path) if segment[2]
    ]

    path_weights = np.exp([score_path(path) for path in paths])
    expected = [
        [
            path_weights[[(*span, label) in path for path in paths]].sum()
            for label in (1, 2)
        ]
        for span in spans
    ]
    assert np.allclose(
        compute_expected_counts(length, np.array(spans), scores, transitions)[0],
        expected / path_weights.sum(),
    )


def test_tagger_finds_exact_spans_in_unseen_sentences():
    examples = list(generate_examples(600, seed=99))
    expected = {(n, span) for n, (_, spans) in enumerate(examples) for span in spans}
    predicted = {
        (n, span)
        for n, (text, _) in enumerate(examples)
        for span in default_tagger().tag(text)
    }
    assert len(expected & predicted) >= 0.95 * max(len(expected), len(predicted))


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("Ring (020) 555-0147 today", [("phone", "(020) 555-0147", False)]),
        ("paid with 4111111111111112 twice", [("card", "4111111111111112", False)]),
        ("paid with 4111111111111111 twice", [("card", "4111111111111111", True)]),
        (
            "ask kim [at] example [dot] com please",
            [("email", "kim [at] example [dot] com", False)],
        ),
        ("seen by Dr. Alex Example on ward 7", [("name", "Alex Example", False)]),
        ("😀 is at 192.0.2.1.", [("ip", "192.0.2.1", True)]),
        ("Licensed under the Apache License, Version 2.0.", []),
        ("On 2019-03-04 we sold 1,250,000 units at $4.50, up 12% since 1998.", []),
    ],
)
def test_tagger_supplements_patterns_and_ignores_non_pii_numbers(text, expected):
    assert [
        (kind, text[start:end], is_base)
        for kind, start, end, is_base in default_tagger().find(text)
    ] == expected


def test_tagger_learns_new_entity_type_from_annotations():
    examples = [
        (f"badge QX-{n} in room {n}", [Span("badge", 6, 12)]) for n in range(100, 130)
    ]
    assert train_tagger(examples).tag("lost QX-777 in room 777") == [
        Span("badge", 5, 11)
    ]


def test_masks_spans_through_end_of_long_text(spark):
    filler = random_text(1, 50_000)
    tagged_df = find_personal_data(
        documents(
            spark,
            [f"é😀 a@b.example {filler} 192.0.2.1", "1.2.3.4@x.y!", "clean", None],
        )
    )
    expected = [(f"é😀 [email] {filler} [ip]",), ("[email]!",), ("clean",), (None,)]
    assert rows(tagged_df.select(mask_spans(F.col("text"), F.col("spans")))) == expected


def test_handles_edge_cases_and_empty_input(spark):
    records = assert_keeps_other_columns(
        find_personal_data(edge_case_documents(spark)), ["spans"]
    )
    assert [row["spans"] for row in records] == [[]] * len(EDGE_CASE_ROWS)
    assert find_personal_data(documents(spark, [])).collect() == []


def test_query_reports_every_base_span(spark, sample_dir):
    texts_by_id = dict(
        rows(queries.read_table(spark, sample_dir).select("doc_id", "text"))
    )
    for doc_id, *counts, digest, spans in rows(
        queries.personal_data_spans(spark, sample_dir)
    ):
        base_spans = sorted(
            reference_spans(texts_by_id.pop(doc_id)), key=lambda span: span.start
        )
        serialized_spans = ["{}:{}:{}".format(*span) for span in base_spans]
        assert counts == [
            sum(span.kind == kind for span in base_spans) for kind in BASE_KINDS
        ]
        assert digest == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        assert set(serialized_spans) <= set(spans.split(","))
    assert not texts_by_id
