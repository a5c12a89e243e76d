from __future__ import annotations

from collections import Counter, defaultdict
from random import Random

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

import corpus_pipeline
from shoptrail.llm.tokens import Tokenizer
from shoptrail.sources.scratch import materialize
from tests.llm.corpus import (
    assert_keeps_other_columns,
    documents,
    replace_random_words,
    edge_case_documents,
    random_text,
)
from tests.support import to_multiset, rows

STAGES = dict(corpus_pipeline.STAGES)


def count_doc_ids(docs: DataFrame) -> Counter:
    return Counter(doc_id for (doc_id,) in rows(docs.select("doc_id")))


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean_texts = [random_text(n, 200) for n in range(30)]
    injected_texts = [
        "too short",
        "on and on " * 40,
        clean_texts[0],
        replace_random_words(clean_texts[1], 2, Random(0)),
    ]
    texts = [f"{text}\nShare this page" for text in clean_texts] + injected_texts
    docs = documents(spark, texts, ["a", "b"]).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))

    results = [docs]
    for stage in STAGES.values():
        results.append(materialize(stage(spark, results[-1], str(tmp_path))))
    _, filtered_df, exact_deduped_df, near_deduped_df, mixed_df, packed_df = results

    assert all(result_df.dtypes == docs.dtypes for result_df in results[:-1])
    assert to_multiset(filtered_df.select("text", "n_chars")) == to_multiset(
        (text, len(text)) for text in clean_texts + injected_texts[2:]
    )
    assert count_doc_ids(filtered_df) - count_doc_ids(exact_deduped_df) == {0: 1}
    assert count_doc_ids(exact_deduped_df) - count_doc_ids(near_deduped_df) == {33: 1}
    assert (
        set(count_doc_ids(mixed_df)) <= set(count_doc_ids(near_deduped_df))
        and count_doc_ids(mixed_df).total() == 45
        and max(count_doc_ids(mixed_df).values()) == 2
    )
    tokenizer = Tokenizer()
    expected_lengths = [
        (doc_id, len(tokenizer.encode_text(text)))
        for doc_id, text in rows(mixed_df.select("doc_id", "text"))
    ]
    assert to_multiset(packed_df.select("doc_id", "length")) == to_multiset(
        expected_lengths
    )
    assert to_multiset(corpus_pipeline.run(spark, str(tmp_path))) == to_multiset(
        packed_df
    )


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("quality_rules", [7]),
        ("exact_dedup", [10]),
        ("near_dedup", [12]),
        ("mixing", range(13, 25)),
    ],
)
def test_stage_handles_edge_cases_and_preserves_columns(spark, name, kept):
    docs = edge_case_documents(spark)
    result_df = STAGES[name](spark, docs, "")
    records = assert_keeps_other_columns(result_df)
    assert result_df.columns == docs.columns
    assert len(records) in kept


def test_packing_handles_edge_cases(spark):
    docs = edge_case_documents(spark)
    assert count_doc_ids(
        STAGES["packing"](spark, docs, "").filter("start = 0")
    ) == count_doc_ids(docs)


def test_handles_empty_input(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_build_reports_zero_row_counts_for_empty_input(spark, tmp_path, capsys):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    corpus_pipeline.main([str(tmp_path), str(tmp_path / "out")])
    report = [line.split("\t")[:2] for line in capsys.readouterr().out.splitlines()]
    assert report == [[name, "0"] for name in (*STAGES, "sequences")]


def test_build_resumes_after_failure_and_packs_entire_mixture(
    spark, tmp_path, monkeypatch
):
    table_path = str(tmp_path / "documents.parquet")
    output_dir = str(tmp_path / "out")
    documents(
        spark,
        [None, random_text(0, 9_000), *(random_text(n, 150) for n in range(1, 12))],
        ["a", "b"],
    ).write.parquet(table_path)

    def build_with_failing_stages(*stage_names: str) -> dict[str, str]:
        def fail(spark, docs, sf_dir):
            return docs.withColumn(
                "text", F.raise_error("made-up crash").cast("string")
            )

        monkeypatch.setattr(
            corpus_pipeline,
            "STAGES",
            list((STAGES | dict.fromkeys(stage_names, fail)).items()),
        )
        return corpus_pipeline.build(spark, str(tmp_path), output_dir)

    with pytest.raises(Exception, match="made-up crash"):
        build_with_failing_stages("mixing")
    paths = build_with_failing_stages("quality_rules", "exact_dedup", "near_dedup")
    assert paths["mixing"].endswith("attempt-2")

    mixed_df, placements_df, sequences_df = (
        spark.read.parquet(paths[name]) for name in ("mixing", "packing", "sequences")
    )
    tokens_by_sequence = dict(rows(sequences_df.select("sequence_id", "tokens")))
    tokens_by_doc = defaultdict(list)
    for piece in placements_df.orderBy("start").collect():
        tokens_by_doc[piece.doc_id, piece.copy] += tokens_by_sequence[
            piece.sequence_id
        ][piece.offset :][: piece.length]
    encode = Tokenizer().encode_text
    expected = [
        (doc_id, encode(text))
        for doc_id, text in rows(mixed_df.select("doc_id", "text"))
    ]
    assert to_multiset(
        (doc_id, tokens) for (doc_id, _), tokens in tokens_by_doc.items()
    ) == to_multiset(expected)
    assert (
        sequences_df.agg(F.sum("filled")).first()[0]
        == sum(map(len, tokens_by_doc.values()))
        > 8_192
    )

    documents(spark, ["one more"]).write.mode("append").parquet(table_path)
    with pytest.raises(ValueError, match="other files"):
        build_with_failing_stages()
