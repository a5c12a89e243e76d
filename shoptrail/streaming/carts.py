"""Streaming cart conversion: detect whether a cart event is followed by a purchase of the item within an hour."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoptrail.analytics.messages import decode, is_valid_item_record
from shoptrail.domain import HOUR, MESSAGE_KEY, MICROS_PER_SECOND, MINUTE
from shoptrail.functions.times import round_down
from shoptrail.operators.ordered import aggregate_as_of
from shoptrail.sources.topics import Topic
from shoptrail.sources.warehouse import Warehouse
from shoptrail.streaming.runner import (
    DEFAULT_INTERVAL,
    MicroBatch,
    read_topic_stream,
    start_stream,
    updating_state,
)

_JOB = "carts"
_USER_ITEM_KEYS = ["user_id", "item_id"]
_BUCKET_SECONDS = 2 * MINUTE


def _aggregate_time_buckets(records: DataFrame) -> DataFrame:
    """Aggregate cart and purchase events by user, item and time bucket.

    ``carts`` holds the bucket's cart events, ``buys`` its purchase timestamps, and ``next_buy`` the earliest
    purchase timestamp in the following hour.
    """
    events = records.filter(
        is_valid_item_record() & (F.col("cart_val") | F.col("buy_val"))
    )
    event_bucket = round_down("sent_second", _BUCKET_SECONDS)
    sent_micros = F.col("sent_micros")
    target_buckets = F.sequence(
        F.when(F.col("buy_val"), event_bucket - HOUR).otherwise(event_bucket),
        event_bucket,
        F.lit(_BUCKET_SECONDS),
    )
    is_event_bucket = F.col("slot") == event_bucket
    return (
        events.withColumn("slot", F.explode(target_buckets))
        .groupBy(*_USER_ITEM_KEYS, "slot")
        .agg(
            F.collect_list(
                F.when(
                    is_event_bucket & F.col("cart_val"),
                    F.struct(*MESSAGE_KEY, sent_micros),
                )
            ).alias("carts"),
            F.collect_set(
                F.when(is_event_bucket & F.col("buy_val"), sent_micros)
            ).alias("buys"),
            F.min(F.when(~is_event_bucket, sent_micros)).alias("next_buy"),
        )
    )


@updating_state
def _write_cart_to_buy_times(batch: MicroBatch) -> None:
    """Write each cart event in the updated buckets with its time to purchase, or null if none follows within an hour.

    An as-of lookup on negated timestamps avoids a pairwise join of carts and purchases. Additional purchases can
    only reduce the time to purchase, so the table keeps the minimum value written.
    """
    buckets = batch.rows.filter(F.size("carts") > 0)
    carts = buckets.select(*_USER_ITEM_KEYS, F.inline("carts")).withColumn(
        "countdown", -F.col("sent_micros")
    )
    buys = buckets.select(
        *_USER_ITEM_KEYS,
        F.explode(F.array_append("buys", F.col("next_buy"))).alias("buy_micros"),
    ).dropna()
    buys = buys.withColumn("countdown", -F.col("buy_micros"))
    matched = aggregate_as_of(
        carts,
        buys,
        _USER_ITEM_KEYS,
        "countdown",
        MINUTE * MICROS_PER_SECOND,
        {"buy_micros": F.min},
    )
    time_to_buy = F.col("buy_micros") - F.col("sent_micros")
    batch.append(
        batch.warehouse.cart_waits,
        matched.withColumn(
            "wait_micros", F.when(time_to_buy <= HOUR * MICROS_PER_SECOND, time_to_buy)
        ),
    )


def start_cart_matching(
    warehouse: Warehouse, topic: Topic, interval: float | None = DEFAULT_INTERVAL
) -> StreamingQuery:
    """Start a stream that matches cart events to purchases, regardless of arrival order.

    State is keyed by user, item and two-minute bucket. Each micro-batch reads only the state entries that its
    messages update.
    """
    return start_stream(
        _aggregate_time_buckets(decode(read_topic_stream(warehouse, topic, _JOB))),
        warehouse,
        _JOB,
        _write_cart_to_buy_times,
        interval,
    )


def cart_outcomes(warehouse: Warehouse) -> DataFrame:
    """Return every processed cart event with its ``converted`` flag and time to purchase."""
    converted = F.col("wait_micros").isNotNull().alias("converted")
    return warehouse.cart_waits.read().select(
        *MESSAGE_KEY, *_USER_ITEM_KEYS, converted, "wait_micros"
    )
