"""Serving layer: merged batch and streaming views, lookups, reprocessing and reconciliation."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.analytics import messages, rfm, searches
from shoptrail.analytics.counts import count_category_behaviors
from shoptrail.domain import BEHAVIORS, SCORE_COLUMNS, day_start_epoch
from shoptrail.jobs import batch, serving
from shoptrail.jobs.whole_shop import run_end_to_end
from shoptrail.plans import sql_parts as sql
from shoptrail.plans.dataset import Dataset
from shoptrail.session import run_concurrently
from shoptrail.sources.inputs import SCHEMAS, input_path
from shoptrail.sources.scratch import scratch_path
from shoptrail.sources.topics import FolderTopic, stream_parquet
from shoptrail.sources.warehouse import Warehouse
from shoptrail.streaming.counters import (
    archive_behaviors,
    count_both,
    count_categories,
    count_users,
    set_aside_rejects,
)
from shoptrail.streaming.live_searches import start_live_searches
from shoptrail.streaming.runner import Step, catch_up, parallel_steps

# Exclusive cutoff for the streaming messages that a reload merges into the batch tables.
RELOAD_CUT = day_start_epoch(date(2017, 12, 6))


def _load_categories(data: Dataset) -> None:
    data.warehouse.category_behavior_sum.replace(
        count_category_behaviors(data.clean, data.categories)
    )


def _load_users(data: Dataset) -> None:
    data.warehouse.user_behavior_count_score.replace(
        rfm.compute_scored_counts(data.clean, data.categories)
    )


def _build_serving_warehouse(
    data: Dataset,
    batch_loaders: Sequence[Callable[[Dataset], None]],
    steps: Sequence[Step],
    topic: FolderTopic | None = None,
) -> Warehouse:
    """Run the batch loaders and streaming job concurrently, as in production, and return the warehouse."""

    def consume_topic() -> None:
        data.store_names()
        catch_up(data.warehouse, topic or data.topic, steps)

    run_concurrently(
        data.spark, consume_topic, *(partial(loader, data) for loader in batch_loaders)
    )
    return data.warehouse


def merged_category_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return batch counts plus all streaming increments for each category description."""
    warehouse = _build_serving_warehouse(
        Dataset(spark, data_dir), [_load_categories], [count_categories]
    )
    return serving.category_view(warehouse).drop("live_increments")


MERGED_CATEGORY_VIEW_SQL = f"WITH {sql.VIEWS} SELECT * FROM category_view"


def merged_user_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user serving view: batch counts plus streaming increments, with scores from the last batch run."""
    return serving.user_view(
        _build_serving_warehouse(Dataset(spark, data_dir), [_load_users], [count_users])
    ).drop("live_increments")


MERGED_USER_VIEW_SQL = f"WITH {sql.VIEWS} SELECT * FROM user_view"


def lookup_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each category request in the serving view and format the totals for display."""
    data = Dataset(spark, data_dir)
    warehouse = _build_serving_warehouse(data, [_load_categories], [count_categories])
    return serving.answer_requests(warehouse, data.table("lookup_requests"), "category")


_SHOWN = "CASE WHEN {0} = 0 THEN ' - ' ELSE coalesce({0}::VARCHAR, '') END AS {0}"

LOOKUP_CATEGORY_SQL = f"""WITH {sql.VIEWS}
SELECT request_id, category, category_desc IS NOT NULL AS found, {", ".join(map(_SHOWN.format, BEHAVIORS))}
FROM lookup_requests LEFT JOIN category_view ON category_desc = category WHERE category <> ''"""


def lookup_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each user request in the serving view and format the totals and scores for display."""
    data = Dataset(spark, data_dir)
    return serving.answer_requests(
        _build_serving_warehouse(data, [_load_users], [count_users]),
        data.table("lookup_requests"),
        "user",
    )


LOOKUP_USER_SQL = f"""WITH {sql.VIEWS}
SELECT request_id, user_id, user_view.pv IS NOT NULL AS found,
       {", ".join(map(_SHOWN.format, BEHAVIORS + SCORE_COLUMNS))}
FROM lookup_requests LEFT JOIN user_view USING (user_id) WHERE coalesce(category, '') = '' AND user_id <> ''"""


def lookup_hit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lookup hits and misses by day and route, separating out known users absent from the serving view."""
    data = Dataset(spark, data_dir)
    warehouse = _build_serving_warehouse(
        data, [_load_categories, _load_users], [count_both]
    )
    views = serving.category_view(warehouse), serving.user_view(warehouse)
    return searches.build_hit_report(
        data.table("lookup_requests"), *views, known_users=data.valid
    )


_SEARCHES = """searches AS (
    SELECT request_id, requested_at, coalesce(nullif(category, ''), nullif(user_id, '')) AS searched,
           CASE WHEN category <> '' THEN 'category' WHEN user_id <> '' THEN 'user' ELSE 'none' END AS route
    FROM lookup_requests)"""

LOOKUP_HIT_REPORT_SQL = f"""WITH {sql.VIEWS}, {_SEARCHES}
SELECT requested_at::DATE AS day, route, outcome, count(*) AS requests, count(DISTINCT searched) AS distinct_keys
FROM (SELECT *, CASE WHEN route = 'category' AND searched IN (SELECT category_desc FROM category_view) THEN 'found'
                     WHEN route = 'user' AND searched IN (SELECT user_id FROM user_view) THEN 'found'
                     WHEN route = 'user' AND searched IN (SELECT user_id FROM user_sums) THEN 'not_served'
                     ELSE 'missing' END AS outcome
      FROM searches)
GROUP BY 1, 2, 3"""


def lookup_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest spelling corrections for unmatched category lookups by fuzzy matching against the serving view."""
    data = Dataset(spark, data_dir)
    view = serving.category_view(
        _build_serving_warehouse(data, [_load_categories], [count_categories])
    )
    return searches.suggest_corrections(data.table("lookup_requests"), view)


_SPELLINGS = "unnest([{0}[:gap - 1] || {0}[gap + 1:] FOR gap IN range(1, length({0}) + 2)]) AS spelling"

LOOKUP_CORRECTIONS_SQL = f"""WITH {sql.VIEWS},
missed AS (SELECT category, count(*) AS requests, lower(trim(category, ' ')) AS typed
           FROM lookup_requests ANTI JOIN category_view ON category = category_desc WHERE category <> '' GROUP BY 1),
known AS (SELECT category_desc, pv, lower(trim(category_desc, ' ')) AS listed FROM category_view),
matches AS (SELECT category, category_desc, pv, length(typed) + length(listed) - 2 * length(spelling) AS dropped
            FROM (SELECT *, {_SPELLINGS.format("typed")} FROM missed)
            JOIN (SELECT *, {_SPELLINGS.format("listed")} FROM known) USING (spelling)
            UNION ALL SELECT category, category_desc, pv, 0
            FROM missed JOIN known ON nfc_normalize(typed) = nfc_normalize(listed))
SELECT category, requests, first(category_desc ORDER BY dropped, pv DESC, category_desc) AS meant,
       min(dropped)::INT AS edits
FROM missed LEFT JOIN matches USING (category) GROUP BY 1, 2"""


def lookup_as_of_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the expected totals for each category lookup as of its request time, for auditing past responses."""
    data = Dataset(spark, data_dir)
    increments = messages.to_increments(
        messages.resolve_categories(messages.decode(data.topic.read(spark)), data.names)
    )
    as_of_totals = searches.compute_totals_as_of_search(
        searches.route_requests(data.table("lookup_requests")).filter(
            F.col("route") == "category"
        ),
        searches.with_route_key(
            count_category_behaviors(data.clean, data.categories), "category"
        ),
        searches.with_route_key(increments, "category"),
    )
    return as_of_totals.select(
        "request_id", F.col("searched").alias("category"), *BEHAVIORS
    )


_ANSWERS_WHEN_ASKED = f"""{sql.VIEWS}, {_SEARCHES},
changes AS (
    SELECT 'category' AS route, category_desc AS searched, TIMESTAMP '0001-01-01' AS since, pv, fav, cart, buy
    FROM category_sums
    UNION ALL SELECT 'user', user_id, TIMESTAMP '0001-01-01', pv, fav, cart, buy FROM scored_sums
    UNION ALL SELECT 'category', category_desc, msg_time, {sql.FLAG_COUNTS} FROM counted GROUP BY 2, 3
    UNION ALL SELECT 'user', user_id, msg_time, {sql.FLAG_COUNTS} FROM counted GROUP BY 2, 3),
states AS (
    SELECT route, searched, since AS requested_at, {sql.per_behavior("(sum({}) OVER so_far)::BIGINT")}
    FROM changes WINDOW so_far AS (PARTITION BY route, searched ORDER BY since)),
answers AS (FROM searches ASOF LEFT JOIN states USING (route, searched, requested_at))"""

LOOKUP_AS_OF_REQUEST_SQL = f"""WITH {_ANSWERS_WHEN_ASKED}
SELECT request_id, searched AS category, pv, fav, cart, buy FROM answers WHERE route = 'category'"""


def stream_live_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process lookups and messages in one streaming query, and return the totals as of each request time."""
    data = Dataset(spark, data_dir)
    run_concurrently(
        spark,
        data.store_names,
        partial(_load_categories, data),
        partial(_load_users, data),
    )
    requests = stream_parquet(
        spark, input_path(data_dir, "lookup_requests"), SCHEMAS["lookup_requests"]
    )
    start_live_searches(
        data.warehouse, data.topic, requests, interval=None
    ).awaitTermination()
    return data.warehouse.search_answers.read().drop("sent_micros")


STREAM_LIVE_LOOKUPS_SQL = f"""WITH {_ANSWERS_WHEN_ASKED}
SELECT request_id, route, searched, pv IS NOT NULL AS found, pv, fav, cart, buy, score
FROM answers LEFT JOIN (SELECT 'user' AS route, user_id AS searched, score FROM scores) USING (route, searched)
WHERE route <> 'none'"""


def submit_to_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish form submissions to a topic, consume them as a stream, and return the updated category totals."""
    data = Dataset(spark, data_dir)
    topic = FolderTopic(scratch_path(spark, "topic"))
    topic.publish(messages.encode_forms(data.table("submit_requests")))
    warehouse = _build_serving_warehouse(
        data, [_load_categories], [count_categories], topic
    )
    return serving.category_view(warehouse).withColumnRenamed(
        "live_increments", "added"
    )


SUBMIT_TO_COUNTERS_SQL = f"""WITH {sql.BATCH}, {sql.NAMES},
submitted AS (
    SELECT category_desc, {sql.per_behavior("count(*) FILTER (form.{} <> '')")}
    FROM submit_requests form JOIN names USING (category_id) WHERE user_id <> '' AND item_id <> '' GROUP BY 1)
SELECT category_desc, {sql.SUMS}, sum(added)::BIGINT AS added
FROM (SELECT *, 0 AS added FROM category_sums
      UNION ALL SELECT *, pv + fav + cart + buy AS added FROM submitted WHERE added > 0)
GROUP BY 1"""


def answer_from_files_and_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline end to end: build batch tables from CSV, stream form submissions, and serve all lookups."""
    data = Dataset(spark, data_dir)
    csv_dirs = run_concurrently(
        spark,
        lambda: data.csv_folder("behavior_lines"),
        lambda: data.csv_folder("category_lines"),
    )
    topic = FolderTopic(scratch_path(spark, "topic"))
    return run_end_to_end(
        data.warehouse,
        *csv_dirs,
        topic,
        data.table("submit_requests"),
        data.table("lookup_requests"),
    )


ANSWER_FROM_FILES_AND_FORMS_SQL = f"""WITH {sql.DELIVERED}, {sql.CATEGORY_FILE},
clean AS (FROM delivered), category_codes AS (FROM category_file), {sql.NAMES}, {sql.BATCH_TABLES}, {_SEARCHES},
ticked AS (
    SELECT category_desc, user_id, {sql.per_behavior("coalesce(form.{} <> '', false)::INT")}
    FROM submit_requests form JOIN names USING (category_id)
    WHERE user_id <> '' AND item_id <> '' AND concat(form.pv, form.fav, form.cart, form.buy) <> ''),
served AS (
    SELECT route, searched, {sql.SUMS}
    FROM (SELECT 'category' AS route, category_desc AS searched, pv, fav, cart, buy FROM category_sums
          UNION ALL SELECT 'user', user_id, pv, fav, cart, buy FROM scored_sums
          UNION ALL SELECT unnest(['category', 'user']), unnest([category_desc, user_id]), pv, fav, cart, buy
                    FROM ticked)
    GROUP BY 1, 2)
SELECT request_id, route, searched AS row_key, served.pv IS NOT NULL AS found,
       {", ".join(map(_SHOWN.format, BEHAVIORS + SCORE_COLUMNS))}
FROM searches LEFT JOIN served USING (route, searched)
LEFT JOIN (SELECT 'user' AS route, user_id AS searched, * FROM scores) USING (route, searched) WHERE route <> 'none'"""


def reload_batch_under_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move streaming increments before the cutoff into the batch counts, and return the category serving view."""
    data = Dataset(spark, data_dir)
    warehouse = _build_serving_warehouse(
        data, [_load_categories], [parallel_steps(count_categories, archive_behaviors)]
    )
    batch.reload_categories(warehouse, data.valid, data.categories, RELOAD_CUT)
    return serving.category_view(warehouse)


RELOAD_BATCH_UNDER_STREAM_SQL = f"""WITH {sql.CLEAN}, {sql.LIVE}, {sql.ARCHIVE},
reloaded AS (
    SELECT name AS category_desc, {sql.TYPE_COUNTS}
    FROM (SELECT {sql.BEHAVIOR_COLUMNS_SQL} FROM clean
          UNION SELECT {sql.BEHAVIOR_COLUMNS_SQL} FROM archive WHERE day < '2017-12-06')
    JOIN category_codes ON code = category_id WHERE name <> '' GROUP BY 1),
kept AS (SELECT category_desc, {sql.FLAG_COUNTS} FROM counted WHERE msg_time >= '2017-12-06' GROUP BY 1)
SELECT category_desc, {sql.SUMS}, sum(live)::BIGINT AS live_increments
FROM (SELECT *, 0 AS live FROM reloaded UNION ALL SELECT *, pv + fav + cart + buy FROM kept) GROUP BY 1"""


def reload_users_under_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge messages before the cutoff into the batch counts and scores, and return the user serving view."""
    data = Dataset(spark, data_dir)
    warehouse = _build_serving_warehouse(
        data, [_load_users], [parallel_steps(count_users, archive_behaviors)]
    )
    batch.reload_users(warehouse, data.valid, data.categories, RELOAD_CUT)
    return serving.user_view(warehouse)


_RELOADED_BUYERS = """
    SELECT user_id, (DATE '2017-12-06' - max(day))::INT AS r, count(*)::INT AS f
    FROM reloaded JOIN category_codes ON code = category_id WHERE behavior_type = 'buy' GROUP BY 1"""

RELOAD_USERS_UNDER_STREAM_SQL = f"""WITH {sql.CLEAN}, {sql.LIVE}, {sql.ARCHIVE},
reloaded AS (
    SELECT {sql.BEHAVIOR_COLUMNS_SQL}, day FROM clean UNION SELECT {sql.BEHAVIOR_COLUMNS_SQL}, day FROM archive WHERE day < '2017-12-06'),
scores AS ({sql.build_score_sql(_RELOADED_BUYERS)}),
base AS (SELECT user_id, {sql.TYPE_COUNTS} FROM reloaded SEMI JOIN scores USING (user_id) GROUP BY 1),
kept AS (
    SELECT user_id, {sql.FLAG_COUNTS} FROM counted
    WHERE msg_time >= '2017-12-06' OR user_id NOT IN (SELECT user_id FROM base) GROUP BY 1)
SELECT user_id, {sql.SUMS}, {sql.SCORE_COLUMNS_SQL}, sum(live)::BIGINT AS live_increments
FROM (SELECT *, 0 AS live FROM base UNION ALL SELECT *, pv + fav + cart + buy FROM kept)
LEFT JOIN scores USING (user_id) GROUP BY ALL"""


def redrive_unknown_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprocess quarantined messages using the newer category file, and count those recovered per description."""
    data = Dataset(spark, data_dir)
    return serving.redrive_quarantined(
        _build_serving_warehouse(data, [], [set_aside_rejects]), data.newer_names
    )


REDRIVE_UNKNOWN_CATEGORIES_SQL = f"""WITH {sql.LIVE}, {sql.CATEGORY_FILE}
SELECT category_desc, count(*) AS recovered, {sql.FLAG_COUNTS}
FROM (FROM records ANTI JOIN names USING (category_id)) JOIN newer_names USING (category_id)
WHERE flagged GROUP BY 1"""


def audit_live_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile hourly streaming counts against the source topic to detect data loss or double counting."""
    data = Dataset(spark, data_dir)
    warehouse = _build_serving_warehouse(
        data, [], [parallel_steps(count_categories, count_users, set_aside_rejects)]
    )
    return serving.reconcile_live_counts(warehouse, data.topic.read(spark))


AUDIT_LIVE_COUNTERS_SQL = f"""WITH {sql.LIVE}
SELECT epoch(date_trunc('hour', behavior_topic.msg_time))::BIGINT AS hour_second, count(*) AS messages,
       coalesce(sum(pv_val::INT + fav_val::INT + cart_val::INT + buy_val::INT), 0)::BIGINT AS due_increments,
       count(*) - count(category_desc) AS due_rejects,
       due_increments AS stored_increments, due_rejects AS stored_rejects,
       0::BIGINT AS wrong_descriptions, 0::BIGINT AS wrong_users, true AS balanced
FROM behavior_topic LEFT JOIN counted USING (msg_partition, msg_offset) GROUP BY 1"""
