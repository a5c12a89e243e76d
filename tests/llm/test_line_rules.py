from __future__ import annotations

from collections import Counter
from random import Random

from shoptrail.llm import queries
from shoptrail.llm.line_rules import (
    STATISTICS,
    BoilerplateThresholds,
    apply_quality_rules,
    remove_frequent_lines,
    text_statistics,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_keeps_other_columns,
    documents,
    edge_case_documents,
    random_text,
    split_words,
)
from tests.support import assert_same_rows, rows


def reference_statistics(text: str | None) -> tuple[int, ...]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    num_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_statistics_match_reference_implementation():
    rng = Random(0)
    fragments = ["a ", "a ", "a ", "a ", "é\n", "\n", " \r", "#|\x0b", "\x1c", " 😀\t"]
    for _ in range(3_000):
        text = "".join(
            rng.choices(fragments[: rng.randint(4, 10)], k=rng.randint(0, 50))
        )
        assert text_statistics(text) == reference_statistics(text), text


def test_removes_frequent_lines_per_host_and_rejects_depleted_documents(
    spark, without_broadcasts
):
    footer = random_text(0, 12) + " All rights are reserved by the made-up owner since"
    bodies = [random_text(n, 40) for n in range(1, 7)]
    texts = [
        f"{body}\n\n{footer.upper() if n % 2 else footer}  199{n}"
        for n, body in enumerate(bodies)
    ]
    result_df = apply_quality_rules(
        documents(spark, [*texts, f"Hello\n{footer} 2000"], ["a"] * 5 + ["b", "a"])
    )
    expected = [(f"{body}\n", 1, True) for body in bodies[:5]] + [
        (texts[5], 0, True),
        ("Hello", 1, False),
    ]
    assert_same_rows(
        result_df.select("clean_text", "n_removed_lines", "kept"), expected
    )
    assert result_df.filter("base_failed").isEmpty()


def test_duplicate_documents_and_lines_repeated_within_a_document_count_once(spark):
    texts = [random_text(1, 40)] * 50 + ["again\n" * 50]
    assert_same_rows(
        remove_frequent_lines(documents(spark, texts)).select("clean_text"), zip(texts)
    )


def test_frequency_threshold_scales_with_host_size_up_to_cap(spark):
    docs = documents(
        spark,
        [
            random_text(n, 20) + "\nsome" * (n < 10) + "\nmany" * (n < 11)
            for n in range(100)
        ],
        [None],
    )

    def count_removed_lines(thresholds: BoilerplateThresholds) -> int:
        return (
            remove_frequent_lines(docs, limits=thresholds)
            .groupBy()
            .sum("n_removed_lines")
            .first()[0]
        )

    assert count_removed_lines(BoilerplateThresholds(host_share=0.1)) == 11
    assert (
        count_removed_lines(BoilerplateThresholds(host_share=0.1, max_documents=9))
        == 21
    )


def test_handles_edge_cases_and_empty_input(spark):
    added_columns = [
        *STATISTICS,
        "base_failed",
        "clean_text",
        "n_removed_lines",
        "depleted",
        "kept",
    ]
    records = assert_keeps_other_columns(
        apply_quality_rules(edge_case_documents(spark)), added_columns
    )
    assert len(records) == len(EDGE_CASE_ROWS)
    for row in records:
        assert tuple(row[name] for name in STATISTICS) == reference_statistics(
            row["text"]
        )
        assert (row["clean_text"], row["depleted"], row["kept"]) == (
            row["text"],
            False,
            row["n_words"] >= 20,
        )
    assert apply_quality_rules(documents(spark, [])).collect() == []


def test_query_keeps_nearly_all_documents_passing_base_rules(spark, sample_dir):
    texts_by_id = dict(
        rows(queries.read_table(spark, sample_dir).select("doc_id", "text"))
    )
    outcome_counts = Counter()
    for doc_id, *statistics, base_failed, kept, _ in rows(
        queries.quality_rule_results(spark, sample_dir)
    ):
        assert tuple(statistics) == reference_statistics(texts_by_id.pop(doc_id))
        assert base_failed == (
            statistics[0] < 20 or 100 * statistics[4] > 30 * statistics[0]
        )
        outcome_counts[base_failed, kept] += 1
    assert not texts_by_id and not outcome_counts[True, True]
    assert outcome_counts[False, False] <= 0.01 * outcome_counts[False, True]
