"""Refresh the batch tables from the two CSV inputs, rebuild them from stored rows, or reload them with the archive."""

from __future__ import annotations

import logging
import re
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.analytics import counts, quality, rfm
from shoptrail.analytics.categories import build_category_lookup, join_listings
from shoptrail.analytics.cleaning import (
    deduplicate_behaviors_by_day,
    is_complete,
    filter_valid_behaviors,
    with_dates,
)
from shoptrail.domain import BEHAVIOR_COLUMNS, DAY, EXPORT_DAYS, DayRange
from shoptrail.functions.counters import is_type, total
from shoptrail.functions.times import is_within_days
from shoptrail.jobs.archive import (
    ArchiveCutoff,
    prepare_archive_merge,
    parse_archive_cutoff,
    union_archived,
)
from shoptrail.session import cached, run_concurrently
from shoptrail.sources.csv_files import read_behavior_csv, read_category_csv
from shoptrail.sources.scratch import materialize
from shoptrail.sources.tables import Table
from shoptrail.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_EARLIEST_SECOND = -(2**62)


def store_behaviors(
    warehouse: Warehouse, raw_df: DataFrame, days: DayRange = EXPORT_DAYS
) -> DataFrame:
    """Overwrite the behavior table with the valid, deduplicated rows of ``raw_df`` and return them."""
    return warehouse.behavior.replace(
        deduplicate_behaviors_by_day(filter_valid_behaviors(raw_df, days), days)
    )


def clean_stored_behaviors(
    warehouse: Warehouse, days: DayRange = EXPORT_DAYS
) -> DataFrame:
    """Remove invalid and duplicate rows from the behavior table and return the remaining rows."""
    return store_behaviors(warehouse, warehouse.behavior.read(), days)


def load_behaviors(
    warehouse: Warehouse, csv_path: str, days: DayRange = EXPORT_DAYS
) -> DataFrame:
    """Overwrite the behavior table with the cleaned rows of the CSV files and return them."""
    return store_behaviors(
        warehouse, read_behavior_csv(warehouse.spark, csv_path), days
    )


def load_categories(warehouse: Warehouse, csv_path: str) -> DataFrame:
    """Overwrite the category table with the rows of a CSV file and return them."""
    return warehouse.category.replace(read_category_csv(warehouse.spark, csv_path))


def _get_last_overwrite_label(table: Table) -> str:
    """Return the label of the table's most recent overwrite."""
    return "".join(label for label, _ in table.writes()[-1:])


def store_user_counts(
    warehouse: Warehouse,
    behaviors: DataFrame,
    cutoff: ArchiveCutoff | None = None,
    tallied: bool = False,
) -> DataFrame:
    """Overwrite the user counters, log the number of users and return the stored rows.

    The write label records the behavior table version that was counted and the archive cutoff, if any.
    If ``tallied`` is true, ``behaviors`` is the output of ``counts.preaggregate_user_behaviors``.
    """
    label = f"through_{warehouse.behavior.version()}_{cutoff.label if cutoff else ''}"
    counts_df = (
        counts.sum_user_preaggregates(behaviors)
        if tallied
        else counts.count_user_behaviors(behaviors)
    )
    stored_df = warehouse.user_behavior_count.replace(counts_df, label)
    if log.isEnabledFor(logging.INFO):
        log.info("stored the counters of %d users", count_stored_users(warehouse))
    return stored_df


def get_last_counted_version(warehouse: Warehouse) -> int:
    """Return the behavior table version the user counters were last rebuilt from, or 0 if there is none."""
    match = re.match(
        r"through_(\d+)_", _get_last_overwrite_label(warehouse.user_behavior_count)
    )
    return int(match[1]) if match else 0


def store_live_scores(
    warehouse: Warehouse,
    behaviors: DataFrame,
    categories: DataFrame,
    seconds: range,
    anchor: date = date.min,
) -> DataFrame:
    """Overwrite and return the buyer scores, including archived purchases in the epoch range ``seconds``.

    Recency is measured to the first midnight at or after the end of the range, or to ``anchor`` if that is later.
    """
    archived_df = warehouse.archive.read().filter(
        F.col("behavior_timestamp").between(seconds.start, seconds.stop - 1)
    )
    anchor = max(
        anchor, date(1970, 1, 1) + timedelta(days=(seconds.stop + DAY - 1) // DAY)
    )
    scores_df = rfm.buyer_scores(
        union_archived(behaviors, archived_df), categories, anchor
    )
    return warehouse.user_score_merge.replace(
        scores_df, f"live_{seconds.start}_{seconds.stop}"
    )


def build_user_serving_table(warehouse: Warehouse) -> DataFrame:
    """Overwrite the user serving table with the stored counters joined to the stored scores."""
    joined_df = rfm.join_counts_with_scores(
        warehouse.user_behavior_count.read(), warehouse.user_score_merge.read()
    )
    return warehouse.user_behavior_count_score.replace(
        joined_df, _get_last_overwrite_label(warehouse.user_behavior_count)
    )


def reload_categories(
    warehouse: Warehouse, behaviors: DataFrame, categories: DataFrame, cut_second: int
) -> None:
    """Rebuild the category counts with archived rows before an hour-aligned cutoff and retire their increments.

    The streaming job can keep running, and an interrupted reload is safe to rerun.
    """
    tables = warehouse.category_increments, warehouse.retired_categories
    archived_df, cutoff = prepare_archive_merge(
        warehouse, *tables, cut_second, categories
    )
    counts_df = counts.count_category_behaviors(
        union_archived(behaviors, archived_df), categories
    )
    warehouse.category_behavior_sum.replace(counts_df, cutoff.label)


def _reload_user_counts(
    warehouse: Warehouse, behaviors: DataFrame, cut_second: int, tallied: bool = False
) -> DataFrame:
    """Rebuild the user counters and return their input, pre-aggregated and materialized for reuse if ``tallied``."""
    archived_df, cutoff = prepare_archive_merge(
        warehouse, warehouse.user_increments, warehouse.retired_users, cut_second
    )
    combined_df = union_archived(behaviors, archived_df)
    if tallied:
        combined_df = materialize(counts.preaggregate_user_behaviors(combined_df))
    store_user_counts(warehouse, combined_df, cutoff, tallied)
    return combined_df


def reload_users(
    warehouse: Warehouse, behaviors: DataFrame, categories: DataFrame, cut_second: int
) -> None:
    """Reload the user counters and scores as in ``reload_categories``. Only the final write affects searches.

    The behaviors are scanned once: the pre-aggregation retains the purchases needed for scoring.
    """
    preagg_df = _reload_user_counts(warehouse, behaviors, cut_second, tallied=True)
    store_live_scores(
        warehouse,
        preagg_df.filter(is_type("buy")),
        categories,
        range(_EARLIEST_SECOND, cut_second),
    )
    build_user_serving_table(warehouse)


def rebuild_derived_tables(warehouse: Warehouse, anchor: date) -> None:
    """Rebuild every table derived from the stored behavior table. Recency is measured to ``anchor``.

    Run this after ingesting deliveries or streamed files so that searches reflect them. Archived rows merged by an
    earlier reload or rescore are included again. The category lookup table is not rebuilt, since it may hold newer
    names than the category table.
    """
    behaviors = warehouse.behavior.read()
    categories = warehouse.category.read()

    def rebuild_category_counts() -> None:
        if cutoff := parse_archive_cutoff(warehouse.category_behavior_sum.label()):
            reload_categories(warehouse, behaviors, categories, cutoff.cut_second)
        else:
            warehouse.category_behavior_sum.replace(
                counts.count_category_behaviors(behaviors, categories)
            )

    def rebuild_user_counts() -> None:
        if cutoff := parse_archive_cutoff(
            _get_last_overwrite_label(warehouse.user_behavior_count)
        ):
            _reload_user_counts(warehouse, behaviors, cutoff.cut_second)
        else:
            store_user_counts(warehouse, behaviors)

    def rebuild_buyer_scores() -> None:
        if match := re.fullmatch(
            r"live_(-?\d+)_(-?\d+)", warehouse.user_score_merge.label()
        ):
            store_live_scores(
                warehouse,
                behaviors,
                categories,
                range(*map(int, match.groups())),
                anchor,
            )
        else:
            warehouse.user_score_merge.replace(
                rfm.buyer_scores(behaviors, categories, anchor)
            )

    run_concurrently(
        warehouse.spark,
        rebuild_category_counts,
        rebuild_user_counts,
        rebuild_buyer_scores,
        lambda: warehouse.category_behavior.replace(
            join_listings(behaviors, categories)
        ),
        lambda: warehouse.types_found.replace(quality.types_found(behaviors)),
    )
    build_user_serving_table(warehouse)


def run_full_refresh(
    warehouse: Warehouse,
    behavior_csv: str,
    category_csv: str,
    days: DayRange = EXPORT_DAYS,
    anchor: date | None = None,
) -> DataFrame:
    """Rebuild the eight batch tables and two data quality tables from CSV files and return the control totals.

    Recency is measured to ``anchor``, by default the day after the range. Each table is overwritten
    atomically from its stored upstream tables, so an interrupted refresh is safe to rerun.
    """
    complete_df = read_behavior_csv(warehouse.spark, behavior_csv).filter(is_complete())
    # Cache to parse the files once for both the behavior table and the daily counts, which include out-of-range days.
    with cached(
        deduplicate_behaviors_by_day(complete_df, days).select(*BEHAVIOR_COLUMNS)
    ) as deduped_df:
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.behavior.replace(
                with_dates(deduped_df.filter(is_within_days(days)))
            ),
            lambda: warehouse.category_id_desc.replace(
                build_category_lookup(load_categories(warehouse, category_csv))
            ),
        )
        run_concurrently(
            warehouse.spark,
            lambda: rebuild_derived_tables(warehouse, anchor or days.day_after),
            lambda: warehouse.days_found.replace(
                quality.count_rows_per_day(with_dates(deduped_df), days)
            ),
        )
    return compute_control_totals(warehouse)


def count_stored_users(warehouse: Warehouse) -> int:
    """Count the users with stored counters, including non-buyers."""
    return warehouse.user_behavior_count.read().count()


def compute_control_totals(warehouse: Warehouse) -> DataFrame:
    """Compute the row count, purchase total and score total of each stored batch table for reconciliation."""
    null_long = F.lit(None).cast("long")
    measures = {
        "behavior": (F.count_if(is_type("buy")), null_long),
        "category": (null_long, null_long),
        "category_behavior": (F.count_if(is_type("buy")), null_long),
        "category_behavior_sum": (total("buy"), null_long),
        "category_id_desc": (null_long, null_long),
        "user_behavior_count": (total("buy"), null_long),
        "user_score_merge": (total("f"), total("score")),
        "user_behavior_count_score": (total("buy"), total("score")),
    }
    table_totals = (
        warehouse.table(name)
        .read()
        .agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            buy_total.alias("buy_total"),
            score_total.alias("score_total"),
        )
        for name, (buy_total, score_total) in measures.items()
    )
    return reduce(DataFrame.union, table_totals)
