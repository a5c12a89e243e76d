"""Queries for the counter tables and for dashboard traffic metrics and rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoptrail.analytics import counts, traffic, visits
from shoptrail.analytics.categories import with_category_name
from shoptrail.jobs import batch
from shoptrail.plans import sql_parts as sql
from shoptrail.plans.checking import BURST_USERS_SQL
from shoptrail.plans.dataset import Dataset


def category_behavior_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the serving table of view, favorite, cart and buy counts per category description."""
    dataset = Dataset(spark, data_dir)
    return dataset.warehouse.category_behavior_sum.replace(
        counts.count_category_behaviors(dataset.clean, dataset.categories)
    )


CATEGORY_BEHAVIOR_SUM_SQL = f"WITH {sql.BATCH} SELECT * FROM category_sums"


def category_id_desc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the streaming job's lookup table, which maps each category id to a single description."""
    return Dataset(spark, data_dir).store_names()


CATEGORY_ID_DESC_SQL = f"WITH {sql.NAMES} SELECT * FROM names"


def user_behavior_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the serving table of view, favorite, cart and buy counts per user, regardless of category."""
    dataset = Dataset(spark, data_dir)
    return batch.store_user_counts(dataset.warehouse, dataset.clean)


USER_BEHAVIOR_COUNT_SQL = f"WITH {sql.BATCH} SELECT * FROM user_sums"


def total_pv_uv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total page views and the exact unique visitor count as a single row."""
    return traffic.count_views_and_visitors(Dataset(spark, data_dir).clean)


TOTAL_PV_UV_SQL = f"""WITH {sql.CLEAN}
SELECT sum((behavior_type = 'pv')::INT)::BIGINT AS pv, count(DISTINCT user_id) AS uv FROM clean"""


def daily_pv_uv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return page views and the exact unique visitor count per UTC day."""
    return traffic.count_views_and_visitors(Dataset(spark, data_dir).clean, "day")


DAILY_PV_UV_SQL = f"""WITH {sql.CLEAN}
SELECT day, count(*) FILTER (behavior_type = 'pv') AS pv, count(DISTINCT user_id) AS uv FROM clean GROUP BY 1"""


def repurchase_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of buyers with more than one purchase, or null if there are no buyers."""
    return traffic.compute_repurchase_rate(Dataset(spark, data_dir).clean)


REPURCHASE_RATE_SQL = f"""WITH {sql.BATCH}
SELECT count(*) FILTER (buy > 0) AS buyers, count(*) FILTER (buy > 1) AS repeat_buyers,
       repeat_buyers / nullif(buyers, 0) AS repurchase_rate
FROM user_sums"""


def category_repurchase_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of repeat buyers within each category description."""
    dataset = Dataset(spark, data_dir)
    return traffic.compute_repurchase_rate(
        with_category_name(dataset.clean, dataset.names), "category_desc"
    )


CATEGORY_REPURCHASE_RATE_SQL = f"""WITH {sql.NAMED}
SELECT category_desc, count(*) AS buyers, count(*) FILTER (buys > 1) AS repeat_buyers,
       repeat_buyers / buyers AS repurchase_rate
FROM (SELECT category_desc, user_id, count(*) AS buys FROM named WHERE behavior_type = 'buy' GROUP BY ALL)
GROUP BY 1"""


def top_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten users by purchases, with all four behavior counts."""
    return counts.top_buyers(
        counts.count_user_behaviors(Dataset(spark, data_dir).clean)
    )


TOP_BUYERS_SQL = f"""WITH {sql.BATCH}
SELECT (row_number() OVER (ORDER BY buy DESC, user_id))::INT AS place, * FROM user_sums QUALIFY place <= 10"""


def category_buy_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all category descriptions by purchases, with their purchase share and purchases per view."""
    dataset = Dataset(spark, data_dir)
    return counts.rank_categories_by_purchases(
        counts.count_category_behaviors(dataset.clean, dataset.categories)
    )


CATEGORY_BUY_RANKING_SQL = f"""WITH {sql.BATCH}
SELECT category_desc, (row_number() OVER (ORDER BY buy DESC, category_desc))::INT AS place, pv, buy,
       buy / nullif(sum(buy) OVER (), 0) AS buy_share, buy / nullif(pv, 0) AS buys_per_view
FROM category_sums"""


def top_items_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-selling items per category description, with their views and distinct buyers."""
    dataset = Dataset(spark, data_dir)
    return counts.get_best_sellers(dataset.clean, dataset.names)


TOP_ITEMS_PER_CATEGORY_SQL = f"""WITH {sql.NAMED}
SELECT category_desc,
       (row_number() OVER (PARTITION BY category_desc ORDER BY buy DESC, pv DESC, item_id))::INT AS place,
       item_id, buy, pv, buyers
FROM (SELECT category_desc, item_id, {sql.TYPE_COUNTS},
             count(DISTINCT user_id) FILTER (behavior_type = 'buy') AS buyers
      FROM named GROUP BY 1, 2)
WHERE buy > 0 QUALIFY place <= 10"""


def category_day_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count behaviors and exact unique visitors by category description and day, with subtotals and a grand total."""
    dataset = Dataset(spark, data_dir)
    return traffic.build_category_day_cube(dataset.clean, dataset.names)


CATEGORY_DAY_ROLLUP_SQL = f"""WITH {sql.NAMED}
SELECT ['category_day', 'category', 'day', 'total'][grouping(category_desc, day) + 1] AS grain,
       category_desc, day, {sql.TYPE_COUNTS}, count(DISTINCT user_id) AS uv
FROM named GROUP BY CUBE (category_desc, day) HAVING count(*) > 0"""


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily retention for each cohort of users first seen on the same day."""
    return traffic.compute_retention(Dataset(spark, data_dir).valid)


COHORT_RETENTION_SQL = f"""WITH {sql.CLEAN},
members AS (SELECT min(day) AS cohort_day, list(DISTINCT day) AS active_days FROM clean GROUP BY user_id)
SELECT cohort_day, days_later, count(*) AS cohort_size,
       count(*) FILTER (list_contains(active_days, cohort_day + days_later)) AS active_users,
       active_users / cohort_size AS retention
FROM (SELECT *, unnest(generate_series(0, DATE '2017-12-03' - cohort_day))::INT AS days_later FROM members)
GROUP BY 1, 2"""


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily active users, along with active users and buyers over a trailing seven-day window."""
    return traffic.count_weekly_active_users(Dataset(spark, data_dir).valid)


ROLLING_ACTIVE_USERS_SQL = f"""WITH {sql.CLEAN}
SELECT days.day, count(DISTINCT user_id) FILTER (clean.day = days.day) AS daily_users,
       count(DISTINCT user_id) AS weekly_users,
       count(DISTINCT user_id) FILTER (behavior_type = 'buy') AS weekly_buyers,
       daily_users / weekly_users AS stickiness
FROM (SELECT DISTINCT day FROM clean) AS days JOIN clean ON clean.day BETWEEN days.day - 6 AND days.day
GROUP BY 1"""


def hourly_traffic_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly traffic and purchases per view for weekends and weekdays, to schedule offers and maintenance."""
    return traffic.compute_hourly_profile(Dataset(spark, data_dir).clean)


HOURLY_TRAFFIC_PROFILE_SQL = f"""WITH {sql.CLEAN}
SELECT isodow(day) > 5 AS weekend, hour({sql.EVENT_TIMESTAMP})::INT AS hour_of_day, {sql.TYPE_COUNTS},
       count(DISTINCT user_id) AS uv, buy / nullif(pv, 0) AS buys_per_view
FROM clean GROUP BY 1, 2"""


def category_view_swings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each category description's daily views with its baseline share, to detect campaigns and outages."""
    dataset = Dataset(spark, data_dir)
    return traffic.compute_view_deviations(dataset.clean, dataset.names)


CATEGORY_VIEW_SWINGS_SQL = f"""WITH {sql.NAMED},
viewed AS (SELECT category_desc, day, count(*) AS n FROM named WHERE behavior_type = 'pv' GROUP BY ALL),
cells AS (SELECT DISTINCT category_desc AS name, DATE '2017-11-25' + range::INT AS shown FROM viewed, range(9))
SELECT name AS category_desc, shown AS day,
       coalesce(sum(n) FILTER (viewed.category_desc = name AND viewed.day = shown), 0)::BIGINT AS views,
       coalesce(sum(n) FILTER (viewed.category_desc = name AND viewed.day <> shown), 0)
           / sum(n) FILTER (viewed.day <> shown) * coalesce(sum(n) FILTER (viewed.day = shown), 0) AS expected_views,
       (views - expected_views) / nullif(sqrt(expected_views), 0) AS swing
FROM cells, viewed GROUP BY name, shown"""


def counts_without_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute category counts excluding accounts with burst activity, and the share of events excluded."""
    dataset = Dataset(spark, data_dir)
    return counts.count_excluding_accounts(
        dataset.clean, dataset.categories, visits.detect_bursts(dataset.valid)
    )


COUNTS_WITHOUT_BURSTS_SQL = f"""WITH {sql.BATCH}, bursting AS ({BURST_USERS_SQL})
SELECT category_desc, {sql.per_behavior("count(*) FILTER (behavior_type = '{}' AND peak_rows IS NULL)")},
       count(peak_rows) FILTER (behavior_type IN ('pv', 'fav', 'cart', 'buy')) AS excluded,
       excluded / nullif(excluded + pv + fav + cart + buy, 0) AS excluded_share
FROM joined LEFT JOIN bursting USING (user_id) WHERE category_desc <> '' GROUP BY 1"""
