"""Tests for sharing a micro-batch across the steps of a streaming job."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shoptrail.streaming.runner import MicroBatch, parallel_steps


@pytest.mark.parametrize("size", [0, 20])
def test_batch_is_decoded_once_before_parallel_steps_start(spark, warehouse, size):
    decode_count = spark.sparkContext.accumulator(0)
    observed_counts = []

    @F.udf("long")
    def decode(offset):
        decode_count.add(1)
        return offset

    def record_counts(batch: MicroBatch) -> None:
        observed_counts.append(
            (decode_count.value, len(batch.rows.select("offset").collect()))
        )

    batch_df = spark.range(size, numPartitions=2).select(decode("id").alias("offset"))
    parallel_steps(record_counts, record_counts)(
        MicroBatch(warehouse, "live", 0, batch_df)
    )
    assert observed_counts == [(size, size)] * 2
    assert decode_count.value == size
