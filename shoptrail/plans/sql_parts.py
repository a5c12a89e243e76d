"""Reusable DuckDB SQL fragments that define the expected results of the named queries."""

from __future__ import annotations

from shoptrail.domain import BEHAVIORS, FLAGS


def per_behavior(template: str) -> str:
    """Build a select list with one column per behavior, substituting the behavior for ``{}`` in the template."""
    return ", ".join(
        f"{template.replace('{}', behavior)} AS {behavior}" for behavior in BEHAVIORS
    )


def csv_field(index: int) -> str:
    """Build SQL to extract a zero-indexed field of ``line_text``; null if missing, empty or its quote is unclosed."""
    field_pattern = '"(?:[^"]|"")*"|[^",][^,]*|'
    raw_field = f"regexp_extract(line_text, '^(?:(?:{field_pattern}),){{{index}}}({field_pattern})(?:,|$)', 1)"
    unquoted = f"""replace({raw_field}[2:-2], '""', '"')"""
    return f"""nullif(CASE WHEN {raw_field} LIKE '"%' THEN {unquoted} ELSE {raw_field} END, '')"""


def build_score_sql(buyers_sql: str, partition_clause: str = "") -> str:
    """Add recency and frequency ranks, their scores and a total score to a query with columns ``r`` and ``f``."""
    return f"""
    SELECT *, greatest(6 - r_rank, 0) AS r_score, greatest(6 - f_rank, 0) AS f_score, r_score + f_score AS score
    FROM (SELECT *, (dense_rank() OVER ({partition_clause} ORDER BY r))::INT AS r_rank,
                    (dense_rank() OVER ({partition_clause} ORDER BY f DESC))::INT AS f_rank
          FROM ({buyers_sql}))"""


TYPE_COUNTS = per_behavior("count(*) FILTER (behavior_type = '{}')")
FLAG_COUNTS = per_behavior("count(*) FILTER ({}_val)")
SUMS = per_behavior("coalesce(sum({}), 0)::BIGINT")
SCORE_COLUMNS_SQL = "r, r_rank, r_score, f, f_rank, f_score, score"
BEHAVIOR_COLUMNS_SQL = (
    "user_id, item_id, category_id, behavior_type, behavior_timestamp"
)
IS_COMPLETE = "user_id <> '' AND item_id <> '' AND category_id <> '' AND behavior_type <> '' AND behavior_timestamp IS NOT NULL"
IN_RANGE = "behavior_timestamp BETWEEN 1511568000 AND 1512345599"
EVENT_TIMESTAMP = "make_timestamp(behavior_timestamp::BIGINT * 1000000)"
DATES = f"strftime({EVENT_TIMESTAMP}, '%Y-%m-%d %H:%M:%S') AS behavior_date, {EVENT_TIMESTAMP}::DATE AS day"

CLEAN = f"""clean AS (
    SELECT DISTINCT {BEHAVIOR_COLUMNS_SQL}, {DATES} FROM behavior_log WHERE {IS_COMPLETE} AND {IN_RANGE})"""

NAMES = """names AS (
    SELECT code AS category_id, min(name) AS category_desc
    FROM category_codes WHERE code <> '' AND name <> '' GROUP BY code)"""

NAMED = (
    f"{CLEAN}, {NAMES}, named AS (SELECT * FROM clean JOIN names USING (category_id))"
)

_BUYERS = """
    SELECT user_id, (DATE '2017-12-04' - max(day))::INT AS r, count(*) AS f
    FROM joined WHERE behavior_type = 'buy' GROUP BY user_id"""

# CTEs for the batch tables. Requires ``clean`` and ``category_codes``.
BATCH_TABLES = f"""
joined AS (SELECT clean.*, name AS category_desc FROM clean JOIN category_codes ON code = category_id),
category_sums AS (SELECT category_desc, {TYPE_COUNTS} FROM joined WHERE category_desc <> '' GROUP BY 1),
user_sums AS (SELECT user_id, {TYPE_COUNTS} FROM clean GROUP BY 1),
scores AS (SELECT user_id, {SCORE_COLUMNS_SQL} FROM ({build_score_sql(_BUYERS)})),
scored_sums AS (SELECT * REPLACE (f::INT AS f) FROM user_sums JOIN scores USING (user_id))"""

BATCH = f"{CLEAN}, {BATCH_TABLES}"

DELIVERED = f"""parsed_lines AS (
    SELECT line_id, file_name, {csv_field(0)} AS user_id, {csv_field(1)} AS item_id,
           {csv_field(2)} AS category_id, {csv_field(3)} AS behavior_type, {csv_field(4)} AS time_text,
           CASE WHEN regexp_full_match(time_text, '-?[0-9]+') THEN try_cast(time_text AS INT) END
               AS behavior_timestamp
    FROM behavior_lines),
delivered AS (SELECT DISTINCT {BEHAVIOR_COLUMNS_SQL}, {DATES} FROM parsed_lines WHERE {IS_COMPLETE} AND {IN_RANGE})"""

CATEGORY_FILE = f"""category_file AS (
    SELECT line_no, {csv_field(0)} AS code, {csv_field(1)} AS name FROM category_lines WHERE line_text <> ''),
newer_names AS (
    SELECT code AS category_id, arg_max(name, line_no) AS category_desc
    FROM category_file WHERE code <> '' AND name <> '' GROUP BY code)"""

_FLAG_COLUMNS = ", ".join(
    f"coalesce((body -> '{flag}')::VARCHAR = 'true', false) AS {flag}"
    for flag in FLAGS.values()
)

RECORDS = f"""decoded AS (
    SELECT msg_partition, msg_offset, msg_time, msg_value, epoch_us(msg_time) AS sent_micros,
           floor(epoch(msg_time))::BIGINT AS sent_second,
           coalesce(json_type(body) = 'OBJECT', false) AS well_formed, body ->> 'user_id' AS user_id,
           body ->> 'item_id' AS item_id, body ->> 'category_id' AS category_id, {_FLAG_COLUMNS},
           pv_val OR fav_val OR cart_val OR buy_val AS flagged
    FROM (SELECT *, CASE WHEN json_valid(msg_value) THEN msg_value END AS body FROM behavior_topic)),
records AS (SELECT * FROM decoded WHERE user_id <> '' AND category_id <> '')"""

LIVE = f"{RECORDS}, {NAMES}, counted AS (SELECT * FROM records JOIN names USING (category_id) WHERE flagged)"

# CTE that unpivots live messages into behavior rows. Requires ``records``.
ARCHIVE = f"""archive AS (
    SELECT msg_partition, msg_offset, {BEHAVIOR_COLUMNS_SQL}, {DATES}
    FROM (SELECT *, sent_second AS behavior_timestamp, unnest(['pv', 'fav', 'cart', 'buy']) AS behavior_type,
                 unnest([pv_val, fav_val, cart_val, buy_val]) AS reported
          FROM records WHERE item_id <> '')
    WHERE reported)"""

VIEWS = f"""{BATCH}, {LIVE},
category_view AS (
    SELECT category_desc, {SUMS}
    FROM (FROM category_sums UNION ALL SELECT category_desc, {FLAG_COUNTS} FROM counted GROUP BY 1) GROUP BY 1),
user_view AS (
    SELECT user_id, {per_behavior("coalesce(base.{}, 0) + coalesce(live.{}, 0)")}, {SCORE_COLUMNS_SQL}
    FROM scored_sums base FULL JOIN (SELECT user_id, {FLAG_COUNTS} FROM counted GROUP BY 1) live USING (user_id))"""
