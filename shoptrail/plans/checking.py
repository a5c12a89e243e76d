"""Data quality checks on the raw data and the streaming topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoptrail.analytics import messages, quality, sketches, visits
from shoptrail.domain import FLAGS, ID_COLUMNS, MESSAGE_KEY
from shoptrail.plans import sql_parts as sql
from shoptrail.plans.dataset import Dataset


def check_behavior_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per day in the export, including out-of-range days, to expose bad timestamps."""
    return quality.days_found(Dataset(spark, data_dir).table("behavior_log"))


CHECK_BEHAVIOR_DAYS_SQL = f"""
SELECT {sql.EVENT_TIMESTAMP}::DATE AS day, count(*) AS row_count, bool_and({sql.IN_RANGE}) AS in_range
FROM (SELECT DISTINCT * FROM behavior_log WHERE {sql.IS_COMPLETE}) GROUP BY 1"""


def check_behavior_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cleaned rows per behavior type and flag unknown types."""
    return quality.types_found(Dataset(spark, data_dir).clean)


CHECK_BEHAVIOR_TYPES_SQL = f"""WITH {sql.CLEAN}
SELECT behavior_type, count(*) AS row_count, behavior_type IN ('pv', 'fav', 'cart', 'buy') AS is_known
FROM clean GROUP BY 1"""


def cleaning_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many rows each cleaning stage drops, and how many the category join drops and outputs."""
    dataset = Dataset(spark, data_dir)
    return quality.build_row_loss_report(
        dataset.table("behavior_log"), dataset.categories
    )


CLEANING_LOSS_REPORT_SQL = f"""WITH {sql.BATCH},
complete AS (FROM behavior_log WHERE {sql.IS_COMPLETE}), unrepeated AS (SELECT DISTINCT * FROM complete)
SELECT (SELECT count(*) FROM behavior_log) AS raw_rows,
       (SELECT count(*) FROM behavior_log) - (SELECT count(*) FROM complete) AS incomplete_rows,
       (SELECT count(*) FROM complete) - (SELECT count(*) FROM unrepeated) AS repeated_rows,
       (SELECT count(*) FROM unrepeated WHERE NOT {sql.IN_RANGE}) AS out_of_range_rows,
       (SELECT count(*) FROM clean) AS clean_rows,
       (SELECT count(*) FROM clean ANTI JOIN category_codes ON code = category_id) AS unmatched_rows,
       (SELECT count(*) FROM joined) AS joined_rows"""


def duplicate_category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate codes in the category table and count the extra rows they add to the join."""
    dataset = Dataset(spark, data_dir)
    return quality.find_duplicate_codes(dataset.valid, dataset.categories)


DUPLICATE_CATEGORY_CODES_SQL = f"""WITH {sql.CLEAN}
SELECT *, (listings - 1) * (SELECT count(*) FROM clean WHERE category_id = code) AS extra_rows
FROM (SELECT code, count(*) AS listings, count(DISTINCT nullif(name, '')) AS name_count
      FROM category_codes WHERE code <> '' GROUP BY 1 HAVING listings > 1)"""


def unmatched_category_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ids missing from the category table, with the rows, users and purchases the join drops."""
    dataset = Dataset(spark, data_dir)
    return quality.find_unmatched_category_ids(dataset.valid, dataset.categories)


UNMATCHED_CATEGORY_IDS_SQL = f"""WITH {sql.CLEAN}
SELECT category_id, count(*) AS row_count, count(DISTINCT user_id) AS user_count,
       count(*) FILTER (behavior_type = 'buy') AS buy
FROM clean ANTI JOIN category_codes ON code = category_id GROUP BY 1"""


def item_category_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find items with more than one category id, whose events are therefore split across counters."""
    return quality.find_multi_category_items(Dataset(spark, data_dir).clean)


ITEM_CATEGORY_CONFLICTS_SQL = f"""WITH {sql.CLEAN}
SELECT item_id, count(*) AS category_count, first(category_id ORDER BY n DESC, category_id) AS main_category_id,
       sum(n)::BIGINT AS row_count, row_count - max(n) AS stray_rows
FROM (SELECT item_id, category_id, count(*) AS n FROM clean GROUP BY ALL) GROUP BY 1 HAVING category_count > 1"""


def reconcile_buy_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each buyer's scored frequency with the buy count, tracing gaps to unmatched or duplicate codes."""
    dataset = Dataset(spark, data_dir)
    return quality.find_frequency_mismatches(dataset.clean, dataset.categories)


RECONCILE_BUY_FREQUENCY_SQL = f"""WITH {sql.CLEAN}
SELECT user_id, count(*) AS buy, sum(k)::BIGINT AS f, count(*) FILTER (k = 0) AS lost,
       sum(greatest(k - 1, 0))::BIGINT AS extra, f > 0 AS has_score
FROM (SELECT user_id, (SELECT count(*) FROM category_codes WHERE code = category_id) AS k
      FROM clean WHERE behavior_type = 'buy')
GROUP BY 1 HAVING lost > 0 OR extra > 0"""


def heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys that cause skew: users, items and categories with at least 0.5% of the raw export."""
    return sketches.find_heavy_hitters(Dataset(spark, data_dir).table("behavior_log"))


HEAVY_HITTERS_SQL = """
SELECT field_name, field_value, count(*) AS row_estimate
FROM (UNPIVOT behavior_log ON user_id, item_id, category_id INTO NAME field_name VALUE field_value)
WHERE field_value <> '' GROUP BY 1, 2 QUALIFY 200 * count(*) >= sum(count(*)) OVER (PARTITION BY field_name)"""


def burst_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely bots: accounts with 30 or more events within one minute."""
    return visits.detect_bursts(Dataset(spark, data_dir).valid)


BURST_USERS_SQL = f"""WITH {sql.CLEAN}
SELECT user_id, max(recent) AS peak_rows, first(t ORDER BY recent DESC, t)::BIGINT AS peak_second,
       count(*) AS row_count
FROM (SELECT user_id, behavior_timestamp AS t,
             count(*) OVER (PARTITION BY user_id ORDER BY behavior_timestamp RANGE 59 PRECEDING) AS recent
      FROM clean)
GROUP BY 1 HAVING peak_rows >= 30"""


def replay_topic_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every retained message into a typed record, to inspect what producers wrote to the topic."""
    decoded_df = messages.decode(Dataset(spark, data_dir).topic.read(spark))
    return decoded_df.select(*MESSAGE_KEY, "well_formed", *ID_COLUMNS, *FLAGS.values())


REPLAY_TOPIC_RECORDS_SQL = f"""WITH {sql.RECORDS}
SELECT msg_partition, msg_offset, well_formed, user_id, item_id, category_id, pv_val, fav_val, cart_val, buy_val
FROM decoded"""


def topic_lateness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of out-of-order messages and their lateness per topic partition."""
    return messages.compute_lateness(Dataset(spark, data_dir).topic.read(spark))


TOPIC_LATENESS_REPORT_SQL = """
SELECT msg_partition, count(*) AS message_count, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       count(*) FILTER (delay > 2000000) AS late_count, count(*) FILTER (delay > 3600000000) AS very_late_count,
       max(delay) AS max_late_micros
FROM (SELECT *, epoch_us(max(msg_time) OVER (PARTITION BY msg_partition ORDER BY msg_offset))
                - epoch_us(msg_time) AS delay
      FROM behavior_topic)
GROUP BY 1"""
