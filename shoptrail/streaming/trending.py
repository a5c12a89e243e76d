"""Most viewed items per one-hour window, sliding every 15 minutes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoptrail.analytics.messages import decode, is_valid_item_record
from shoptrail.domain import HOUR, MINUTE
from shoptrail.functions.times import round_down
from shoptrail.operators.ranking import top_n
from shoptrail.sources.topics import Topic
from shoptrail.sources.warehouse import Warehouse
from shoptrail.streaming.runner import (
    DEFAULT_INTERVAL,
    MicroBatch,
    read_topic_stream,
    start_stream,
    updating_state,
)

TOP_N = 5
_JOB = "trending"
_SLIDE_SECONDS = 15 * MINUTE


def _get_top_items(window_counts: DataFrame) -> DataFrame:
    return top_n(
        window_counts, [F.desc("view_count"), "item_id"], TOP_N, ["window_second"]
    )


@updating_state
def _append_top_items(batch: MicroBatch) -> None:
    batch.append(batch.warehouse.trend_leaders, _get_top_items(batch.rows))


def start_trending(
    warehouse: Warehouse, topic: Topic, interval: float | None = DEFAULT_INTERVAL
) -> StreamingQuery:
    """Start a stateful count of views by window and item, appending each batch's top-N candidates per window.

    Counts only increase, so only items viewed in the batch can enter a window's top N. No other counts are read.
    """
    views = decode(read_topic_stream(warehouse, topic, _JOB)).filter(
        is_valid_item_record() & F.col("pv_val")
    )
    last_window_start = round_down("sent_second", _SLIDE_SECONDS)
    window_starts = F.explode(
        F.sequence(
            last_window_start - HOUR + _SLIDE_SECONDS,
            last_window_start,
            F.lit(_SLIDE_SECONDS),
        )
    ).alias("window_second")
    counts = (
        views.select(window_starts, "item_id")
        .groupBy("window_second", "item_id")
        .agg(F.count("*").alias("view_count"))
    )
    return start_stream(counts, warehouse, _JOB, _append_top_items, interval)


def trending_items(warehouse: Warehouse) -> DataFrame:
    """Return each window's current top items with their rank in ``place``. Ties are broken by ascending item ID."""
    return _get_top_items(warehouse.trend_leaders.read())
