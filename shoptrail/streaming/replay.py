"""Split retained messages into batches for replay in arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.operators.joins import join_lookup
from shoptrail.sources.scratch import materialize


def split_into_batches(messages: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split messages into consecutive batches, each covering an equal share of every partition's offset range."""
    offset_ranges = materialize(
        messages.groupBy("msg_partition").agg(
            F.min("msg_offset").alias("first"), F.max("msg_offset").alias("last")
        )
    )
    offset_fraction = (F.col("msg_offset") - F.col("first")) / (
        F.col("last") - F.col("first") + 1
    )
    batch_index = F.least(
        F.floor(offset_fraction * num_batches), F.lit(num_batches - 1)
    )
    messages_with_ranges = join_lookup(messages, offset_ranges, ["msg_partition"])
    return [
        messages_with_ranges.filter(batch_index == i).select(*messages.columns)
        for i in range(num_batches)
    ]
