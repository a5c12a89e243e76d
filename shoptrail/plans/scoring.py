"""Recency, frequency and monetary (RFM) scoring of buyers."""

from __future__ import annotations

import uuid
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.analytics import rfm
from shoptrail.domain import EXPORT_DAYS, DayRange
from shoptrail.jobs import exports, scores
from shoptrail.plans import sql_parts as sql
from shoptrail.plans.dataset import Dataset
from shoptrail.session import run_concurrently
from shoptrail.streaming.counters import archive_behaviors
from shoptrail.streaming.runner import catch_up

# The export date range plus the following three days of streaming messages.
EXPORT_AND_LIVE_DAYS = DayRange(EXPORT_DAYS.first, date(2017, 12, 6))
# Snapshot dates with at least one prior day of export data.
MORNINGS = DayRange(EXPORT_DAYS.first + timedelta(days=1), EXPORT_DAYS.day_after)


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each buyer's recency and frequency, with the rank and score for each metric and the total score."""
    data = Dataset(spark, data_dir)
    return data.warehouse.user_score_merge.replace(
        rfm.buyer_scores(data.clean, data.categories)
    )


RFM_SCORES_SQL = f"WITH {sql.BATCH} SELECT * FROM scores"


def user_behavior_count_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the serving table for user lookups, with behavior counts and scores for each scored buyer."""
    data = Dataset(spark, data_dir)
    return data.warehouse.user_behavior_count_score.replace(
        rfm.compute_scored_counts(data.clean, data.categories)
    )


USER_BEHAVIOR_COUNT_SCORE_SQL = f"WITH {sql.BATCH} SELECT * FROM scored_sums"


def score_catalog_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute user counts and scores via five catalog tables, and return the final table with the total user count."""
    data = Dataset(spark, data_dir)
    database = exports.Database(
        spark, f"shop_{uuid.uuid4().hex}", f"{data.warehouse.root}/catalog"
    )
    exports.score_in_catalog(database, data.table("behavior_log"), data.categories)
    total_users = database.read("user_behavior_count").agg(F.count("*")).scalar()
    return database.read("user_behavior_count_score").withColumn(
        "total_users", total_users
    )


SCORE_CATALOG_TABLES_SQL = f"""WITH {sql.BATCH}
SELECT *, (SELECT count(*) FROM user_sums) AS total_users FROM scored_sums"""


def top_scored_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five buyers by score."""
    data = Dataset(spark, data_dir)
    return rfm.get_top_scored_buyers(rfm.buyer_scores(data.clean, data.categories))


TOP_SCORED_USERS_SQL = f"""WITH {sql.BATCH}
SELECT (row_number() OVER (ORDER BY score DESC, user_id))::INT AS place, user_id, r, f, score
FROM scores QUALIFY place <= 5"""


def rfm_quintiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score buyers by quintile, to differentiate the many who get zero under rank-based scoring."""
    data = Dataset(spark, data_dir)
    return rfm.compute_quintile_scores(
        rfm.compute_recency_frequency(
            rfm.get_listed_purchases(data.clean, data.categories)
        )
    )


RFM_QUINTILES_SQL = f"""WITH {sql.BATCH}
SELECT user_id, r, f, (5 - least(4, 5 * more_recent // rivals))::INT AS r_score,
       (5 - least(4, 5 * more_frequent // rivals))::INT AS f_score, r_score + f_score AS score
FROM (SELECT user_id, r, f, greatest(count(*) OVER () - 1, 1) AS rivals,
             rank() OVER (ORDER BY r) - 1 AS more_recent, rank() OVER (ORDER BY f DESC) - 1 AS more_frequent
      FROM scores)"""


def rfm_monetary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute full RFM scores from orders, since behavior events have no monetary amounts."""
    return rfm.compute_rfm_from_orders(Dataset(spark, data_dir).table("orders"))


_CUSTOMERS = """
    SELECT o_custkey, (max(max(o_orderdate::DATE)) OVER () + 1 - max(o_orderdate::DATE))::INT AS r, count(*) AS f,
           sum(o_totalprice::VARCHAR::DECIMAL(20, 2) * 100)::BIGINT AS m_cents
    FROM orders WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL AND isfinite(o_totalprice) GROUP BY 1"""

RFM_MONETARY_SQL = f"""
SELECT o_custkey, r, r_rank, r_score, f, f_rank, f_score, m_cents, m_rank,
       greatest(6 - m_rank, 0) AS m_score, r_score + f_score + m_score AS score
FROM (SELECT *, (dense_rank() OVER (ORDER BY m_cents DESC))::INT AS m_rank FROM ({sql.build_score_sql(_CUSTOMERS)}))"""


def rfm_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score buyers within each category description to identify its best customers."""
    data = Dataset(spark, data_dir)
    return rfm.compute_scores_by_category(data.clean, data.categories)


_CATEGORY_BUYERS = """
    SELECT category_desc, user_id, (DATE '2017-12-04' - max(day))::INT AS r, count(*) AS f
    FROM joined WHERE behavior_type = 'buy' AND category_desc <> '' GROUP BY 1, 2"""

RFM_BY_CATEGORY_SQL = f"""WITH {sql.BATCH}
SELECT category_desc, user_id, {sql.SCORE_COLUMNS_SQL} FROM ({sql.build_score_sql(_CATEGORY_BUYERS, "PARTITION BY category_desc")})"""


def rfm_daily_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill start-of-day score snapshots, from the export's second day through the day after it ends."""
    data = Dataset(spark, data_dir)
    scores.backfill_scores(data.warehouse, data.clean, data.categories, MORNINGS)
    return scores.score_history(data.warehouse)


_MORNING_BUYERS = """
    SELECT anchor_day, user_id, (anchor_day - max(day))::INT AS r, count(*) AS f
    FROM (SELECT DATE '2017-11-26' + range::INT AS anchor_day FROM range(9)) JOIN joined ON day < anchor_day
    WHERE behavior_type = 'buy' GROUP BY 1, 2"""

RFM_DAILY_BACKFILL_SQL = f"""WITH {sql.BATCH}
SELECT anchor_day, user_id, {sql.SCORE_COLUMNS_SQL} FROM ({sql.build_score_sql(_MORNING_BUYERS, "PARTITION BY anchor_day")})"""


def rfm_score_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count buyers by day-over-day score transition for each snapshot, to show how quickly engagement decays."""
    data = Dataset(spark, data_dir)
    return rfm.count_score_transitions(
        rfm.compute_daily_scores(data.clean, data.categories, MORNINGS)
    )


RFM_SCORE_MOVES_SQL = f"""WITH history AS ({RFM_DAILY_BACKFILL_SQL})
SELECT today.anchor_day, eve.score AS previous_score, today.score, count(*) AS user_count
FROM history today LEFT JOIN history eve ON eve.user_id = today.user_id AND eve.anchor_day = today.anchor_day - 1
GROUP BY ALL"""


def rfm_score_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return buyer counts and behavior totals for each combination of recency and frequency scores."""
    data = Dataset(spark, data_dir)
    return rfm.build_score_matrix(
        rfm.compute_scored_counts(data.clean, data.categories)
    )


RFM_SCORE_GRID_SQL = f"""WITH {sql.BATCH}
SELECT r_score, f_score, count(*) AS user_count, count(*) / sum(count(*)) OVER () AS user_share, {sql.SUMS}
FROM scored_sums GROUP BY 1, 2"""


def rescore_with_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the stored scores to include streamed purchases, and return each buyer's new and previous score."""
    data = Dataset(spark, data_dir)
    warehouse = data.warehouse
    run_concurrently(
        spark,
        lambda: warehouse.user_score_merge.replace(
            rfm.buyer_scores(data.clean, data.categories)
        ),
        lambda: catch_up(warehouse, data.topic, [archive_behaviors]),
    )
    return scores.rescore(warehouse, data.valid, data.categories, EXPORT_AND_LIVE_DAYS)


_ALL_BUYERS = f"""
    SELECT user_id, (DATE '2017-12-07' - max(day))::INT AS r, count(*) AS f
    FROM (SELECT {sql.BEHAVIOR_COLUMNS_SQL}, day FROM clean UNION SELECT {sql.BEHAVIOR_COLUMNS_SQL}, day FROM archive)
    JOIN category_codes ON code = category_id
    WHERE behavior_type = 'buy' AND day BETWEEN '2017-11-25' AND '2017-12-06' GROUP BY 1"""

RESCORE_WITH_STREAM_SQL = f"""WITH {sql.BATCH}, {sql.RECORDS}, {sql.ARCHIVE}
SELECT user_id, {sql.SCORE_COLUMNS_SQL}, previous_score
FROM ({sql.build_score_sql(_ALL_BUYERS)}) LEFT JOIN (SELECT user_id, score AS previous_score FROM scores) USING (user_id)"""
