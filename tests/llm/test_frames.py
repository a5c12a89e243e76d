from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shoptrail.llm.frames import BATCH_BYTES, apply_text_udf
from shoptrail.llm.jaccard_join import with_similarity_components
from shoptrail.llm.packing import attention_costs, pack_documents
from tests.llm.corpus import random_text
from tests.support import assert_same_rows, make_df, rows

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


@pytest.fixture(autouse=True)
def no_batch_limit(spark) -> Iterator[None]:
    spark.conf.unset(BATCH_SETTING)
    yield
    spark.conf.unset(BATCH_SETTING)


def test_text_udf_limits_arrow_batch_size(spark):
    def get_batch_size(texts: pa.Array) -> pa.Array:
        return pa.repeat(len(texts), len(texts))

    text = F.rpad(F.col("id").cast("string"), BATCH_BYTES // 8, "x")
    udf_columns = apply_text_udf(len, "bigint", text), F.arrow_udf(
        get_batch_size, "bigint"
    )(text)
    lengths, batch_sizes = zip(
        *rows(spark.range(64, numPartitions=1).select(*udf_columns)), strict=True
    )
    assert lengths == (BATCH_BYTES // 8,) * 64
    assert max(batch_sizes) <= 8


def test_text_exceeding_batch_limit_is_not_truncated(spark):
    text = F.rpad(F.col("id").cast("string"), 3 * BATCH_BYTES, "x")
    assert (
        rows(
            spark.range(2, numPartitions=1).select(apply_text_udf(len, "bigint", text))
        )
        == [(3 * BATCH_BYTES,)] * 2
    )


def test_preserves_existing_session_batch_limit(spark):
    spark.conf.set(BATCH_SETTING, "7m")
    apply_text_udf(len, "bigint", F.lit(""))
    assert spark.conf.get(BATCH_SETTING) == "7m"


def test_results_are_unchanged_when_groups_span_multiple_batches(spark):
    docs = make_df(
        spark,
        "doc_id bigint, text string",
        [(n, f"{random_text(n % 3, 200)} ending{n}") for n in range(12)],
    )
    expected_placements = rows(
        pack_documents(docs, F.length("text"), attention_costs([2_048, 4_096]))
    )
    spark.conf.set(BATCH_SETTING, "16")
    assert_same_rows(
        pack_documents(docs, F.length("text"), attention_costs([2_048, 4_096])),
        expected_placements,
    )
    assert_same_rows(
        with_similarity_components(docs).select("doc_id", "component_id"),
        [(n, n % 3) for n in range(12)],
    )
