"""Streaming deduplication of producer retries."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoptrail.functions.text import all_non_empty
from shoptrail.sources.topics import Topic
from shoptrail.sources.warehouse import Warehouse
from shoptrail.streaming.runner import (
    DEFAULT_INTERVAL,
    MicroBatch,
    read_topic_stream,
    start_stream,
    updating_state,
)

_JOB = "resends"


@updating_state
def _append_deduplicated(batch: MicroBatch) -> None:
    batch.append(batch.warehouse.first_copies, batch.rows)


def start_resend_filter(
    warehouse: Warehouse, topic: Topic, interval: float | None = DEFAULT_INTERVAL
) -> StreamingQuery:
    """Deduplicate non-empty messages by timestamp and payload, and append them unparsed to ``first_copies``.

    The state stores each timestamp and payload hash and never expires, so arbitrarily late retries are dropped.
    """
    messages = read_topic_stream(warehouse, topic, _JOB).filter(
        all_non_empty("msg_value")
    )
    digest = F.unhex(F.sha2("msg_value", 256)).alias("digest")
    keyed_messages = messages.select(
        F.unix_micros("msg_time").alias("sent_micros"), digest, "msg_value"
    )
    return start_stream(
        keyed_messages.dropDuplicates(["sent_micros", "digest"]),
        warehouse,
        _JOB,
        _append_deduplicated,
        interval,
    )
