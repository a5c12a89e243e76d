"""Shopping analytics: sessions, purchase funnels, market baskets, audiences and clickstream paths."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoptrail.analytics import (
    baskets,
    browsing,
    journeys,
    messages,
    similarity,
    sketches,
    visits,
)
from shoptrail.plans import sql_parts as sql
from shoptrail.plans.dataset import Dataset


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's events with a 30-minute inactivity timeout, and return per-session metrics."""
    return visits.sessionize(Dataset(spark, data_dir).valid)


USER_SESSIONS_SQL = f"""WITH {sql.CLEAN},
paused AS (SELECT *, behavior_timestamp::BIGINT AS t, t - lag(t) OVER (PARTITION BY user_id ORDER BY t) AS pause
           FROM clean),
numbered AS (SELECT *, count(*) FILTER (pause > 1800) OVER (PARTITION BY user_id ORDER BY t) AS ended FROM paused)
SELECT user_id, ended::INT + 1 AS session_no, min(t) AS start_second, max(t) AS end_second,
       count(*) AS row_count, count(DISTINCT item_id) AS item_count, {sql.TYPE_COUNTS}
FROM numbered GROUP BY 1, 2"""


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the view -> favorite/cart -> purchase funnel and direct purchases per category description."""
    data = Dataset(spark, data_dir)
    return journeys.compute_funnel(data.valid, data.names)


_JOURNEY = "OVER (PARTITION BY user_id, item_id, category_desc)"
_VIEWED = f"""{sql.NAMED}, since_view AS (
    SELECT *, behavior_timestamp AS t, min(t) FILTER (behavior_type = 'pv') {_JOURNEY} AS first_view
    FROM named QUALIFY t >= first_view)"""

PURCHASE_FUNNEL_SQL = f"""WITH {_VIEWED},
journeys AS (
    SELECT category_desc, min(t) FILTER (behavior_type IN ('fav', 'cart')) AS first_save,
           max(t) FILTER (behavior_type = 'buy') AS last_buy
    FROM since_view GROUP BY user_id, item_id, category_desc)
SELECT category_desc, count(*) AS viewed, count(first_save) AS saved,
       count(*) FILTER (last_buy >= first_save) AS bought, count(last_buy) - bought AS bought_directly
FROM journeys GROUP BY 1"""


def time_to_buy_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 time from first view to purchase per category description."""
    data = Dataset(spark, data_dir)
    return journeys.compute_time_to_purchase(data.valid, data.names)


SORTED_WAITS_SQL = f"""WITH {_VIEWED}
SELECT category_desc, list(wait ORDER BY wait) AS waits
FROM (SELECT category_desc, min(t - first_view) AS wait FROM since_view WHERE behavior_type = 'buy'
      GROUP BY user_id, item_id, category_desc)
GROUP BY 1"""


def abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find abandoned cart items, counting subsequent views as a signal of continued interest."""
    return journeys.abandoned_carts(Dataset(spark, data_dir).valid)


ABANDONED_CARTS_SQL = f"""WITH {sql.CLEAN}
SELECT user_id, item_id, last_cart::BIGINT AS last_cart_second, count(*) FILTER (behavior_type = 'cart') AS carts,
       count(*) FILTER (behavior_type = 'pv' AND t > last_cart) AS later_views
FROM (SELECT *, behavior_timestamp AS t,
             max(t) FILTER (behavior_type = 'cart') OVER (PARTITION BY user_id, item_id) AS last_cart
      FROM clean)
GROUP BY 1, 2, 3 HAVING carts > 0 AND count(*) FILTER (behavior_type = 'buy' AND t >= last_cart) = 0"""


def purchase_last_touch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each purchase to the user's last preceding view, favorite or add-to-cart event for the item."""
    return journeys.attribute_last_touch(Dataset(spark, data_dir).valid)


PURCHASE_LAST_TOUCH_SQL = f"""WITH {sql.CLEAN}
SELECT buy.user_id, buy.item_id, buy.category_id, buy.behavior_timestamp::BIGINT AS buy_second,
       touch.behavior_type AS touch_type, buy_second - touch.behavior_timestamp AS seconds_before
FROM clean buy LEFT JOIN clean touch
  ON touch.user_id = buy.user_id AND touch.item_id = buy.item_id
 AND touch.behavior_type IN ('pv', 'fav', 'cart') AND touch.behavior_timestamp <= buy.behavior_timestamp
WHERE buy.behavior_type = 'buy'
QUALIFY row_number() OVER (PARTITION BY buy ORDER BY seconds_before, touch_type <> 'cart', touch_type <> 'fav') = 1"""


def items_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return item pairs co-purchased by at least two users, with their lift."""
    return baskets.find_copurchase_pairs(Dataset(spark, data_dir).valid)


_COMMON_BUYERS = f"""{sql.CLEAN},
bought AS (SELECT *, count(*) OVER (PARTITION BY item_id) AS buyers
           FROM (SELECT DISTINCT user_id, item_id FROM clean WHERE behavior_type = 'buy')),
pairs AS (
    SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS common_buyers,
           a.buyers AS buyers_a, b.buyers AS buyers_b
    FROM bought a JOIN bought b ON a.user_id = b.user_id AND a.item_id < b.item_id
    GROUP BY ALL HAVING common_buyers >= 2)"""

ITEMS_BOUGHT_TOGETHER_SQL = f"""WITH {_COMMON_BUYERS}
SELECT *, common_buyers * (SELECT count(DISTINCT user_id) FROM bought) / (buyers_a * buyers_b) AS lift FROM pairs"""


def copurchase_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group purchased items into connected components of the co-purchase graph."""
    return baskets.find_copurchase_groups(Dataset(spark, data_dir).valid)


COPURCHASE_GROUPS_SQL = f"""WITH RECURSIVE {_COMMON_BUYERS},
links AS (SELECT item_a, item_b FROM pairs UNION ALL SELECT item_b, item_a FROM pairs),
reached(item_id, origin) AS (
    SELECT item_id, item_id FROM bought
    UNION SELECT item_b, origin FROM reached JOIN links ON item_a = item_id WHERE origin < item_b)
SELECT item_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached GROUP BY 1"""


def frequent_category_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of purchased category descriptions with at least 0.25% support and four buyers."""
    data = Dataset(spark, data_dir)
    return baskets.find_frequent_category_sets(data.valid, data.names)


FREQUENT_CATEGORY_SETS_SQL = f"""WITH RECURSIVE {sql.NAMED},
bought AS (SELECT DISTINCT user_id, category_desc FROM named WHERE behavior_type = 'buy'),
holders(category_set, user_id, baskets) AS (
    SELECT []::VARCHAR[], user_id, count(*) OVER () FROM bought GROUP BY user_id
    UNION ALL
    SELECT list_append(category_set, category_desc) AS grown, user_id, baskets
    FROM holders JOIN bought USING (user_id) WHERE coalesce(category_desc > category_set[-1], true)
    QUALIFY 400 * count(*) OVER (PARTITION BY grown) >= greatest(baskets, 1600))
SELECT category_set, len(category_set)::INT AS set_size, count(*) AS buyers, count(*) / baskets AS support
FROM holders WHERE set_size > 0 GROUP BY category_set, baskets"""


def similar_shoppers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find user pairs with at least ten distinct items each and a Jaccard similarity of at least 0.5."""
    return similarity.find_similar_users(Dataset(spark, data_dir).valid)


SIMILAR_SHOPPERS_SQL = f"""WITH {sql.CLEAN},
members AS (SELECT *, count(*) OVER (PARTITION BY user_id) AS size
            FROM (SELECT DISTINCT user_id, item_id FROM clean) QUALIFY size >= 10)
SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) AS shared_items,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM members a JOIN members b ON a.item_id = b.item_id AND a.user_id < b.user_id
GROUP BY a.user_id, b.user_id, a.size, b.size HAVING similarity >= 0.5"""


def behavior_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, probability and mean duration of transitions between behavior types, including exits."""
    return browsing.count_behavior_transitions(Dataset(spark, data_dir).clean)


BEHAVIOR_TRANSITIONS_SQL = f"""WITH {sql.CLEAN},
steps AS (
    SELECT behavior_type, lead(behavior_type) OVER visit AS following,
           lead(behavior_timestamp) OVER visit - behavior_timestamp AS pause
    FROM clean WHERE behavior_type IN ('pv', 'fav', 'cart', 'buy')
    WINDOW visit AS (PARTITION BY user_id
                     ORDER BY behavior_timestamp, list_position(['pv', 'fav', 'cart', 'buy'], behavior_type)))
SELECT behavior_type, CASE WHEN pause <= 1800 THEN following ELSE 'exit' END AS next_type, count(*) AS moves,
       avg(pause) FILTER (pause <= 1800) AS mean_seconds,
       count(*) / sum(count(*)) OVER (PARTITION BY behavior_type) AS share
FROM steps GROUP BY 1, 2"""


def items_bought_instead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count purchases that directly follow a view of a different item, to identify sales lost to substitutes."""
    return browsing.count_substitute_purchases(Dataset(spark, data_dir).valid)


ITEMS_BOUGHT_INSTEAD_SQL = f"""WITH {sql.CLEAN},
events AS (SELECT DISTINCT user_id, behavior_timestamp AS t, behavior_type = 'buy' AS is_buy, item_id
           FROM clean WHERE behavior_type IN ('pv', 'buy')),
steps AS (SELECT *, lead(events) OVER (PARTITION BY user_id ORDER BY t, is_buy, item_id) AS later FROM events)
SELECT item_id AS viewed_item, later.item_id AS bought_item, count(*) AS switches,
       count(DISTINCT user_id) AS user_count
FROM steps WHERE NOT is_buy AND later.is_buy AND later.item_id <> item_id AND later.t - t <= 1800 GROUP BY 1, 2"""


def item_browse_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each viewed item's PageRank over view transitions, to show where browsing traffic concentrates."""
    return browsing.browse_rank(Dataset(spark, data_dir).valid)


VIEW_STEPS_SQL = f"""WITH {sql.CLEAN}
SELECT item_id, CASE WHEN lead(t) OVER views - t <= 1800 THEN lead(item_id) OVER views END AS next_item
FROM (SELECT DISTINCT user_id, item_id, behavior_timestamp AS t FROM clean WHERE behavior_type = 'pv')
WINDOW views AS (PARTITION BY user_id ORDER BY t, item_id)"""


def category_conversion_chance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's probability of leading to a purchase in the same session, over any number of steps."""
    return browsing.compute_conversion_probability(Dataset(spark, data_dir).clean)


CATEGORY_STEPS_SQL = f"""WITH {sql.CLEAN}
SELECT category_id,
       CASE WHEN (lead(behavior_timestamp) OVER steps - behavior_timestamp <= 1800) IS NOT TRUE THEN 'exit'
            WHEN lead(behavior_type) OVER steps = 'buy' THEN 'purchase' ELSE 'browse' END AS outcome,
       lead(category_id) OVER steps AS next_category
FROM clean WHERE behavior_type IN ('pv', 'fav', 'cart', 'buy')
WINDOW steps AS (PARTITION BY user_id ORDER BY behavior_timestamp, behavior_type = 'buy', category_id)
QUALIFY behavior_type <> 'buy'"""


def daily_uv_sketch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative unique visitors across batch and streaming data from stored daily sketches."""
    data = Dataset(spark, data_dir)
    daily_sketches = sketches.build_daily_sketches(
        data.clean, messages.decode(data.topic.read(spark))
    )
    return sketches.estimate_visitors(
        data.warehouse.visitor_sketches.replace(daily_sketches)
    )


EXACT_DAILY_VISITORS_SQL = f"""WITH {sql.CLEAN}, {sql.RECORDS},
activity AS (SELECT day, user_id, behavior_type = 'pv' AS is_view FROM clean
             UNION ALL SELECT msg_time::DATE, user_id, pv_val FROM records WHERE flagged)
SELECT day, count(*) FILTER (is_view) AS pv, count(DISTINCT user_id) AS uv,
       (SELECT count(DISTINCT user_id) FROM activity earlier WHERE earlier.day <= activity.day) AS uv_to_date
FROM activity GROUP BY day"""


def category_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate audience sizes and overlap for each pair of category descriptions."""
    data = Dataset(spark, data_dir)
    return sketches.estimate_audience_overlap(data.valid, data.names)


EXACT_AUDIENCES_SQL = f"WITH {sql.NAMED} SELECT category_desc, list(DISTINCT user_id) FROM named GROUP BY 1"
