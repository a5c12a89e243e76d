"""Consumer lag metrics: how far the served counters are behind the topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.domain import MESSAGE_KEY, MICROS_PER_SECOND
from shoptrail.functions.counters import total
from shoptrail.session import cached
from shoptrail.sources.topics import ConsumerPosition, Topic
from shoptrail.streaming.runner import MicroBatch, Step


def _get_served_offsets(batch: MicroBatch) -> DataFrame:
    """Return each partition's served offset and counts by combining the previous measurement with this batch."""
    previous = batch.warehouse.freshness.read().filter(
        F.col("batch_no") == batch.number - 1
    )
    return (
        batch.rows.select(*MESSAGE_KEY, "sent_micros")
        .unionByName(previous, allowMissingColumns=True)
        .groupBy("msg_partition")
        .agg(
            F.count("msg_offset").alias("batch_messages"),
            (F.count("msg_offset") + total("served_messages")).alias("served_messages"),
            F.max(F.coalesce("msg_offset", "served_offset")).alias("served_offset"),
            F.max(F.coalesce("sent_micros", "served_micros")).alias("served_micros"),
            F.min("sent_micros").alias("oldest_in_batch"),
        )
    )


def _backlog(topic: Topic, batch: MicroBatch, served_offsets: DataFrame) -> DataFrame:
    """Return the count, latest offset and time range of the pending messages in each partition."""
    # Safe to collect: one row per topic partition.
    offsets = dict(
        served_offsets.select("msg_partition", "served_offset").dropna().collect()
    )
    return (
        topic.backlog(
            served_offsets.sparkSession,
            ConsumerPosition(
                batch.warehouse.checkpoint(batch.job), batch.number, offsets
            ),
        )
        .groupBy("msg_partition")
        .agg(
            F.count("*").alias("messages_behind"),
            F.max("msg_offset").alias("head_offset"),
            F.unix_micros(F.min("msg_time")).alias("oldest"),
            F.unix_micros(F.max("msg_time")).alias("newest"),
        )
    )


def freshness_monitor(topic: Topic) -> Step:
    """Return a step that appends one row per batch and partition to ``freshness``. Run it after the counter steps.

    ``messages_behind`` counts the messages beyond the highest served offset. ``seconds_behind`` is the time
    between the oldest pending message and the partition's newest message, or 0 when there is no backlog.
    ``seconds_behind_before`` also treats the current batch's messages as pending, giving the peak lag.
    Only the offsets and timestamps of pending messages are read.
    """

    def record_lag(batch: MicroBatch) -> None:
        head_micros = F.greatest("newest", "served_micros")
        metrics = {
            "batch_no": F.lit(batch.number),
            "head_offset": F.coalesce("head_offset", "served_offset"),
            "seconds_behind": (head_micros - F.col("oldest")) / MICROS_PER_SECOND,
            "seconds_behind_before": (
                head_micros - F.least("oldest", "oldest_in_batch")
            )
            / MICROS_PER_SECOND,
            "measured_at": F.current_timestamp(),
        }
        with cached(_get_served_offsets(batch)) as served_offsets:
            lag = (
                served_offsets.join(
                    _backlog(topic, batch, served_offsets), "msg_partition", "full"
                )
                .withColumns(metrics)
                .fillna(0, ["batch_messages", "served_messages", "messages_behind"])
                .fillna(0, ["seconds_behind", "seconds_behind_before"])
            )
            batch.append(batch.warehouse.freshness, lag)

    return record_lag
