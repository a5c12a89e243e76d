"""Ingest and clean raw inputs, merge late-arriving deliveries, and load the star schema for BI tools."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.analytics import categories, cleaning, counts
from shoptrail.domain import EXPORT_DAYS
from shoptrail.jobs import batch, deliveries, star
from shoptrail.plans import sql_parts as sql
from shoptrail.plans.dataset import Dataset
from shoptrail.session import run_concurrently
from shoptrail.sources.csv_files import parse_behavior_lines
from shoptrail.streaming.counters import archive_behaviors
from shoptrail.streaming.runner import catch_up


def ingest_behavior_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the behavior table from the delivered CSV files, dropping invalid lines without failing the job."""
    data = Dataset(spark, data_dir)
    return batch.load_behaviors(data.warehouse, data.csv_folder("behavior_lines")).drop(
        "day"
    )


INGEST_BEHAVIOR_CSV_SQL = f"WITH {sql.DELIVERED} SELECT * EXCLUDE (day) FROM delivered"


def clean_behavior_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw export to the behavior table, then overwrite the table with its cleaned rows."""
    data = Dataset(spark, data_dir)
    data.warehouse.behavior.replace(data.table("behavior_log"))
    return batch.clean_stored_behaviors(data.warehouse).drop("day")


CLEAN_BEHAVIOR_LOG_SQL = f"WITH {sql.CLEAN} SELECT * EXCLUDE (day) FROM clean"


def load_category_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the category table from CSV, keeping all non-blank lines, including duplicate and incomplete ones."""
    data = Dataset(spark, data_dir)
    return batch.load_categories(data.warehouse, data.csv_folder("category_lines"))


LOAD_CATEGORY_CSV_SQL = f"WITH {sql.CATEGORY_FILE} SELECT code, name FROM category_file"


def join_behavior_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join cleaned behaviors to category descriptions and write one row per matching category record."""
    data = Dataset(spark, data_dir)
    joined = categories.join_listings(
        cleaning.deduplicate_behaviors_by_day(data.valid), data.categories
    )
    return data.warehouse.category_behavior.replace(joined).drop("day")


JOIN_BEHAVIOR_CATEGORY_SQL = f"""WITH {sql.BATCH}
SELECT user_id, item_id, category_id, category_desc, behavior_type, behavior_timestamp, behavior_date FROM joined"""


def behavior_csv_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine each line rejected during ingestion with its reason, for reporting to the data provider."""
    data = Dataset(spark, data_dir)
    rejected = cleaning.rejected_lines(
        parse_behavior_lines(data.table("behavior_lines"))
    )
    return data.warehouse.rejected_lines.replace(rejected).drop("line_text")


BEHAVIOR_CSV_REJECTS_SQL = f"""WITH {sql.DELIVERED}
SELECT line_id, file_name,
       CASE WHEN user_id || item_id || category_id || behavior_type || time_text IS NULL THEN 'incomplete'
            WHEN behavior_timestamp IS NULL THEN 'bad_timestamp'
            WHEN NOT {sql.IN_RANGE} THEN 'out_of_range'
            WHEN line_id > min(line_id) OVER (PARTITION BY {sql.BEHAVIOR_COLUMNS_SQL}) THEN 'duplicate' END AS reason
FROM parsed_lines QUALIFY reason IS NOT NULL"""


def batch_refresh_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all eight batch tables from the two CSV inputs, and return each table's control totals."""
    data = Dataset(spark, data_dir)
    csv_dirs = run_concurrently(
        spark,
        lambda: data.csv_folder("behavior_lines"),
        lambda: data.csv_folder("category_lines"),
    )
    return batch.run_full_refresh(data.warehouse, *csv_dirs)


_CONTROL_TOTALS = """
SELECT table_name, row_count, buy_total::BIGINT AS buy_total, score_total::BIGINT AS score_total FROM (
    SELECT 'behavior', count(*), count(*) FILTER (behavior_type = 'buy'), NULL FROM clean
    UNION ALL SELECT 'category', count(*), NULL, NULL FROM category_codes
    UNION ALL SELECT 'category_behavior', count(*), count(*) FILTER (behavior_type = 'buy'), NULL FROM joined
    UNION ALL SELECT 'category_behavior_sum', count(*), coalesce(sum(buy), 0), NULL FROM category_sums
    UNION ALL SELECT 'category_id_desc', count(*), NULL, NULL FROM names
    UNION ALL SELECT 'user_behavior_count', count(*), coalesce(sum(buy), 0), NULL FROM user_sums
    UNION ALL SELECT 'user_score_merge', count(*), coalesce(sum(f), 0), coalesce(sum(score), 0) FROM scores
    UNION ALL SELECT 'user_behavior_count_score', count(*), coalesce(sum(buy), 0), coalesce(sum(score), 0)
              FROM scored_sums
) AS totals(table_name, row_count, buy_total, score_total)"""

BATCH_REFRESH_FROM_FILES_SQL = f"""WITH {sql.DELIVERED}, {sql.CATEGORY_FILE},
clean AS (FROM delivered), category_codes AS (FROM category_file), {sql.NAMES}, {sql.BATCH_TABLES}
{_CONTROL_TOTALS}"""


def _load_export_and_delivery(data: Dataset) -> list[DataFrame]:
    """Write the cleaned export to the behavior table, and stage the late delivery from its CSV files."""
    return run_concurrently(
        data.spark,
        lambda: batch.store_behaviors(data.warehouse, data.table("behavior_log")),
        lambda: deliveries.stage_delivery(
            data.spark, data.csv_folder("behavior_lines")
        ),
    )


def merge_behavior_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a late delivery's new rows into the behavior table, and return daily reconciliation counts."""
    data = Dataset(spark, data_dir)
    existing, delivered = _load_export_and_delivery(data)
    deliveries.merge_delivery(data.warehouse, delivered, "late")
    return deliveries.build_merge_report(
        existing, delivered, deliveries.read_behavior_parts(data.warehouse)
    )


MERGE_BEHAVIOR_DELIVERY_SQL = f"""WITH {sql.CLEAN}, {sql.DELIVERED}
SELECT day, count(*) FILTER (was_stored) AS rows_before, count(*) FILTER (was_stored AND was_sent) AS rows_known,
       count(*) FILTER (was_stored IS NULL) AS rows_added, count(*) AS rows_after
FROM (SELECT *, true AS was_stored FROM clean) NATURAL FULL JOIN (SELECT *, true AS was_sent FROM delivered)
GROUP BY 1"""


def upsert_user_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert counts only for users affected by a late delivery, and return every user's counts and outcome."""
    data = Dataset(spark, data_dir)
    existing, delivered = _load_export_and_delivery(data)
    previous_counts = data.warehouse.user_behavior_count.replace(
        counts.count_user_behaviors(existing)
    )
    deliveries.apply_delivery(data.warehouse, delivered, "late")
    return deliveries.diff_user_counts(
        previous_counts, data.warehouse.user_behavior_count.read()
    )


UPSERT_USER_COUNTS_SQL = f"""WITH {sql.BATCH}, {sql.DELIVERED},
rebuilt AS (SELECT user_id, {sql.TYPE_COUNTS} FROM (FROM clean UNION FROM delivered) GROUP BY 1)
SELECT rebuilt.*, CASE WHEN user_sums.pv IS NULL THEN 'inserted'
                       WHEN rebuilt <> user_sums THEN 'updated' ELSE 'unchanged' END AS outcome
FROM rebuilt LEFT JOIN user_sums ON rebuilt.user_id = user_sums.user_id"""


def rebuild_after_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a late delivery, rebuild the serving tables, and return the control totals."""
    data = Dataset(spark, data_dir)
    warehouse = data.warehouse
    run_concurrently(
        spark,
        lambda: deliveries.merge_delivery(
            warehouse, _load_export_and_delivery(data)[1], "late"
        ),
        lambda: warehouse.category.replace(data.categories),
        data.store_names,
    )
    batch.rebuild_derived_tables(warehouse, EXPORT_DAYS.day_after)
    return batch.compute_control_totals(warehouse)


REBUILD_AFTER_DELIVERY_SQL = f"""WITH {sql.DELIVERED}, exported AS (WITH {sql.CLEAN} FROM clean),
clean AS (FROM exported UNION FROM delivered), {sql.NAMES}, {sql.BATCH_TABLES}
{_CONTROL_TOTALS}"""


def upsert_category_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a newer category file into the category map; codes missing from the file keep their names."""
    data = Dataset(spark, data_dir)
    data.store_names()
    return deliveries.upsert_names(data.warehouse, data.newer_names)


UPSERT_CATEGORY_MAP_SQL = f"""WITH {sql.NAMES}, {sql.CATEGORY_FILE}
SELECT category_id, coalesce(newer.category_desc, names.category_desc) AS category_desc,
       names.category_desc AS previous_desc,
       CASE WHEN previous_desc IS NULL THEN 'inserted'
            WHEN previous_desc <> newer.category_desc THEN 'updated' ELSE 'unchanged' END AS outcome
FROM names FULL JOIN newer_names newer USING (category_id)"""


def restate_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate category counts using the newer category file, and count rows reassigned to and from each name."""
    data = Dataset(spark, data_dir)
    return counts.restated_counts(
        data.clean, categories.merge_category_names(data.names, data.newer_names)
    )


RESTATE_CATEGORY_COUNTS_SQL = f"""WITH {sql.CLEAN},
renamed AS (FROM clean JOIN ({UPSERT_CATEGORY_MAP_SQL}) USING (category_id))
SELECT category_desc, {sql.TYPE_COUNTS}, count(*) FILTER (came) AS moved_in, count(*) FILTER (went) AS moved_out
FROM (SELECT category_desc, behavior_type, outcome <> 'unchanged' AS came, false AS went FROM renamed
      UNION ALL SELECT previous_desc, NULL, false, true FROM renamed WHERE outcome = 'updated')
GROUP BY 1"""


def export_facts_and_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load facts from the export, then the stream archive, and return dimension members with keys and fact counts."""
    data = Dataset(spark, data_dir)
    warehouse = data.warehouse
    run_concurrently(
        spark,
        lambda: star.load_facts(warehouse, data.valid, data.names, load=1),
        lambda: catch_up(warehouse, data.topic, [archive_behaviors]),
    )
    previous_keys = star.read_dimension_members(warehouse).select(
        "dimension", "source_id", F.col("member_key").alias("previous_key")
    )
    star.load_facts(warehouse, warehouse.archive.read(), data.names, load=2)
    return (
        star.read_dimension_members(warehouse)
        .join(previous_keys, ["dimension", "source_id"], "left")
        .join(star.count_facts_per_member(warehouse), ["dimension", "member_key"])
        .select(
            "dimension",
            "source_id",
            "member_key",
            "previous_key",
            "first_load",
            "category_desc",
            "fact_rows",
        )
    )
