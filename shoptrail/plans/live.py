"""Queries that run each streaming job until it has consumed all available input."""

from __future__ import annotations

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.analytics.messages import encode_forms, get_rejected_forms
from shoptrail.domain import BEHAVIORS, MESSAGE_KEY
from shoptrail.jobs import serving
from shoptrail.plans import sql_parts as sql
from shoptrail.plans.dataset import Dataset
from shoptrail.sources.scratch import scratch_path
from shoptrail.sources.topics import FolderTopic
from shoptrail.streaming import carts, counters, trending, visits
from shoptrail.streaming.csv_intake import start_csv_intake
from shoptrail.streaming.freshness import freshness_monitor
from shoptrail.streaming.replay import split_into_batches
from shoptrail.streaming.resends import start_resend_filter
from shoptrail.streaming.runner import MicroBatch, catch_up

_PLANNED_STOP = "planned stop between the two counter tables"


def publish_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each form that has all three ids as a JSON message, and return the topic's content."""
    topic = FolderTopic(scratch_path(spark, "topic"))
    topic.publish(encode_forms(Dataset(spark, data_dir).table("submit_requests")))
    return topic.published(spark)


PUBLISH_SUBMISSIONS_SQL = """
SELECT request_id, json_object(
    'user_id', user_id, 'item_id', item_id, 'category_id', category_id,
    'pv_val', coalesce(pv <> '', false), 'fav_val', coalesce(fav <> '', false),
    'cart_val', coalesce(cart <> '', false), 'buy_val', coalesce(buy <> '', false))::VARCHAR AS msg_value
FROM submit_requests WHERE user_id <> '' AND item_id <> '' AND category_id <> ''"""


def refused_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rejected forms and the ids each is missing, to help locate broken pages."""
    return get_rejected_forms(Dataset(spark, data_dir).table("submit_requests"))


REFUSED_SUBMISSIONS_SQL = """
SELECT request_id, user_id, item_id, category_id,
       concat_ws(',', if(user_id <> '', NULL, 'user_id'), if(item_id <> '', NULL, 'item_id'),
                 if(category_id <> '', NULL, 'category_id')) AS missing
FROM submit_requests WHERE missing <> ''"""


def stream_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count behaviors per category description from streamed messages only."""
    dataset = Dataset(spark, data_dir)
    dataset.store_names()
    catch_up(dataset.warehouse, dataset.topic, [counters.count_categories])
    return serving.category_view(dataset.warehouse).drop("live_increments")


STREAM_CATEGORY_COUNTS_SQL = (
    f"WITH {sql.LIVE} SELECT category_desc, {sql.FLAG_COUNTS} FROM counted GROUP BY 1"
)


def stream_hourly_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count streamed behaviors per category description and event-time hour; late messages update their own hour."""
    dataset = Dataset(spark, data_dir)
    dataset.store_names()
    catch_up(dataset.warehouse, dataset.topic, [counters.count_categories])
    return dataset.warehouse.category_increments.read()


STREAM_HOURLY_CATEGORY_COUNTS_SQL = f"""WITH {sql.LIVE}
SELECT epoch(date_trunc('hour', msg_time))::BIGINT AS hour_second, category_desc, {sql.FLAG_COUNTS}
FROM counted GROUP BY 1, 2"""


def stream_user_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count behaviors per user from streamed messages with a known category."""
    dataset = Dataset(spark, data_dir)
    dataset.store_names()
    catch_up(dataset.warehouse, dataset.topic, [counters.count_users])
    return serving.user_view(dataset.warehouse).select("user_id", *BEHAVIORS)


STREAM_USER_COUNTS_SQL = (
    f"WITH {sql.LIVE} SELECT user_id, {sql.FLAG_COUNTS} FROM counted GROUP BY 1"
)


def stream_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine streamed messages that increment no counter, with their rejection reason and raw payload."""
    dataset = Dataset(spark, data_dir)
    dataset.store_names()
    catch_up(dataset.warehouse, dataset.topic, [counters.set_aside_rejects])
    return serving.quarantine(dataset.warehouse).select(
        *MESSAGE_KEY, "reason", "note", "msg_value"
    )


STREAM_REJECTS_SQL = f"""WITH {sql.LIVE}
SELECT msg_partition, msg_offset,
       CASE WHEN NOT well_formed THEN 'malformed'
            WHEN (user_id <> '' AND category_id <> '') IS NOT TRUE THEN 'missing_id'
            WHEN category_desc IS NULL THEN 'unknown_category' WHEN NOT flagged THEN 'no_flags' END AS reason,
       CASE WHEN reason = 'unknown_category' THEN 'No category for id' || category_id END AS note, msg_value
FROM decoded LEFT JOIN names USING (category_id) WHERE reason IS NOT NULL"""


def stream_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record each streamed message's outcome: counted, with its category description, or rejected, with a reason."""
    dataset = Dataset(spark, data_dir)
    dataset.store_names()
    catch_up(dataset.warehouse, dataset.topic, [counters.keep_receipts])
    return dataset.warehouse.receipts.read()


STREAM_RECEIPTS_SQL = f"""WITH {sql.LIVE}, rejected AS ({STREAM_REJECTS_SQL})
SELECT msg_partition, msg_offset, coalesce(reason, 'counted') AS outcome, category_desc,
       if(reason IS NULL, 'finished increment for' || category_id || ' ' || user_id, note) AS note
FROM decoded LEFT JOIN names USING (category_id) LEFT JOIN rejected USING (msg_partition, msg_offset)"""


def _raise_planned_stop(batch: MicroBatch) -> None:
    raise InterruptedError(_PLANNED_STOP)


def stream_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a mid-batch failure, restart the streaming job and return both counter tables.

    The job fails after counting the first half of the messages per category but not per user. The second
    half arrives while it is down. The restart must complete the uncommitted batch without double counting.
    """
    dataset = Dataset(spark, data_dir)
    dataset.store_names()
    warehouse = dataset.warehouse
    topic = FolderTopic(scratch_path(spark, "topic"))
    first_batch, second_batch = split_into_batches(dataset.topic.read(spark), 2)

    topic.append(first_batch)
    try:
        catch_up(
            warehouse,
            topic,
            [counters.count_categories, _raise_planned_stop, counters.count_users],
        )
    except StreamingQueryException as exc:
        if _PLANNED_STOP not in str(exc):
            raise
    topic.append(second_batch)
    catch_up(warehouse, topic, [counters.count_both])

    category_counts_df = serving.category_view(warehouse).select(
        F.lit("category"), "category_desc", *BEHAVIORS
    )
    user_counts_df = serving.user_view(warehouse).select(
        F.lit("user"), "user_id", *BEHAVIORS
    )
    return category_counts_df.union(user_counts_df).toDF(
        "counter_table", "row_key", *BEHAVIORS
    )


STREAM_RESUME_AFTER_STOP_SQL = f"""WITH {sql.LIVE}
SELECT 'category' AS counter_table, category_desc AS row_key, {sql.FLAG_COUNTS} FROM counted GROUP BY 2
UNION ALL SELECT 'user', user_id, {sql.FLAG_COUNTS} FROM counted GROUP BY 2"""


def archive_stream_behaviors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive streamed messages as behavior rows, one per set flag, for later batch runs."""
    dataset = Dataset(spark, data_dir)
    catch_up(dataset.warehouse, dataset.topic, [counters.archive_behaviors])
    return dataset.warehouse.archive.read().drop("day")


ARCHIVE_STREAM_BEHAVIORS_SQL = (
    f"WITH {sql.RECORDS}, {sql.ARCHIVE} SELECT * EXCLUDE (day) FROM archive"
)


def stream_ingest_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the delivered CSV files as a stream and return the daily traffic metrics it maintains."""
    dataset = Dataset(spark, data_dir)
    start_csv_intake(
        dataset.warehouse, dataset.csv_folder("behavior_lines"), interval=None
    ).awaitTermination()
    return dataset.warehouse.daily_traffic.read()


STREAM_INGEST_CSV_FILES_SQL = f"""WITH {sql.DELIVERED}
SELECT day, count(*) AS row_count, {sql.TYPE_COUNTS}, count(DISTINCT user_id) AS uv FROM delivered GROUP BY 1"""


def stream_trending_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most viewed items per one-hour window, sliding every 15 minutes."""
    dataset = Dataset(spark, data_dir)
    trending.start_trending(
        dataset.warehouse, dataset.topic, interval=None
    ).awaitTermination()
    return trending.trending_items(dataset.warehouse)


STREAM_TRENDING_ITEMS_SQL = f"""WITH {sql.RECORDS}
SELECT window_second,
       (row_number() OVER (PARTITION BY window_second ORDER BY count(*) DESC, item_id))::INT AS place,
       item_id, count(*) AS view_count
FROM (SELECT item_id, (floor(sent_second / 900)::BIGINT - unnest([0, 1, 2, 3])) * 900 AS window_second
      FROM records WHERE pv_val AND item_id <> '')
GROUP BY window_second, item_id QUALIFY place <= 5"""


def stream_drop_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate streamed messages by timestamp and payload to remove producer retries."""
    dataset = Dataset(spark, data_dir)
    start_resend_filter(
        dataset.warehouse, dataset.topic, interval=None
    ).awaitTermination()
    return dataset.warehouse.first_copies.read()


STREAM_DROP_RESENDS_SQL = """
SELECT DISTINCT epoch_us(msg_time) AS sent_micros, msg_value FROM behavior_topic WHERE msg_value <> ''"""


def stream_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's streamed messages, ending a session after more than 30 minutes of inactivity."""
    dataset = Dataset(spark, data_dir)
    catch_up(dataset.warehouse, dataset.topic, [visits.track_visits])
    return visits.live_sessions(dataset.warehouse)


STREAM_USER_SESSIONS_SQL = f"""WITH {sql.RECORDS},
paused AS (SELECT *, sent_micros - lag(sent_micros) OVER (PARTITION BY user_id ORDER BY sent_micros) AS pause
           FROM records),
numbered AS (SELECT *, count(*) FILTER (pause > 1800000000) OVER (PARTITION BY user_id ORDER BY sent_micros) AS visit
             FROM paused)
SELECT user_id, min(sent_micros) AS start_micros, max(sent_micros) AS end_micros, count(*) AS record_count,
       {sql.FLAG_COUNTS}
FROM numbered GROUP BY user_id, visit"""


def stream_cart_to_buy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each streamed cart event converted to a purchase within an hour, and its time to conversion."""
    dataset = Dataset(spark, data_dir)
    carts.start_cart_matching(
        dataset.warehouse, dataset.topic, interval=None
    ).awaitTermination()
    return carts.cart_outcomes(dataset.warehouse)


STREAM_CART_TO_BUY_SQL = f"""WITH {sql.RECORDS}
SELECT cart.msg_partition, cart.msg_offset, cart.user_id, cart.item_id, count(buy.sent_micros) > 0 AS converted,
       min(buy.sent_micros - cart.sent_micros) AS wait_micros
FROM records cart LEFT JOIN records buy
  ON buy.buy_val AND buy.user_id = cart.user_id AND buy.item_id = cart.item_id
 AND buy.sent_micros BETWEEN cart.sent_micros AND cart.sent_micros + 3600000000
WHERE cart.cart_val AND cart.item_id <> '' GROUP BY 1, 2, 3, 4"""


def stream_freshness_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the streaming counter job's consumer lag per micro-batch and topic partition."""
    dataset = Dataset(spark, data_dir)
    dataset.store_names()
    catch_up(
        dataset.warehouse,
        dataset.topic,
        [counters.count_both, freshness_monitor(dataset.topic)],
    )
    return dataset.warehouse.freshness.read().drop("served_micros", "measured_at")
