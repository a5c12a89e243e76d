"""Serving views that combine batch tables with live increments, plus redrive and reconciliation jobs."""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.analytics import messages, searches
from shoptrail.domain import BEHAVIORS, HOUR, MESSAGE_KEY, SCORE_COLUMNS
from shoptrail.functions.counters import (
    counter_total,
    flag_increments,
    total,
    sum_columns,
)
from shoptrail.functions.times import round_down
from shoptrail.jobs.archive import parse_archive_cutoff
from shoptrail.operators.joins import join_lookup
from shoptrail.sources.tables import Table
from shoptrail.sources.warehouse import Warehouse


def _union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def _read_increments(warehouse: Warehouse, table: Table) -> DataFrame:
    increments = table.read(merged=False)
    return increments.unionByName(
        warehouse.recovered_messages.read().select(*increments.columns)
    )


def _build_baseline(
    batch_table: Table, retired_table: Table, others_too: bool
) -> DataFrame:
    """Return the baseline for live increments: batch rows flagged ``in_batch``, plus negated retired increments.

    Retired increments for keys missing from the batch table are subtracted only if ``others_too`` is set. Call this
    before reading the live increments, so that they include everything retired by a concurrent reload.
    """
    label, batch_df = next(iter(batch_table.writes()), None) or (
        "",
        batch_table.read(0),
    )
    dfs = [batch_df.withColumn("in_batch", F.lit(True))]
    if cutoff := parse_archive_cutoff(label):
        negated_df = retired_table.read(cutoff.retired_version).withColumns(
            {name: -F.col(name) for name in BEHAVIORS}
        )
        dfs.append(
            negated_df
            if others_too
            else negated_df.join(batch_df, list(batch_table.key), "left_semi")
        )
    return _union_all(dfs)


def _sum_counters(
    dfs: list[DataFrame], key_col: str, keys: DataFrame | None, *extra_cols: str
) -> DataFrame:
    df = (
        _union_all(dfs)
        if keys is None
        else join_lookup(_union_all(dfs), keys, [key_col], "left_semi")
    )
    live_increments = total(F.when(F.col("in_batch").isNull(), counter_total())).alias(
        "live_increments"
    )
    return df.groupBy(key_col).agg(
        *sum_columns(*BEHAVIORS),
        *(F.max(name).alias(name) for name in extra_cols),
        live_increments,
    )


def category_view(
    warehouse: Warehouse, keys: DataFrame | None = None, live: bool = True
) -> DataFrame:
    """Sum batch and live counters per category description; ``live_increments`` totals the four live counters.

    If ``keys`` is given, only those descriptions are aggregated. Filters on ``category_desc`` are pushed down to both
    the batch and live scans. With ``live=False``, only the baseline is returned.
    """
    dfs = [
        _build_baseline(
            warehouse.category_behavior_sum,
            warehouse.retired_categories,
            others_too=True,
        )
    ]
    if live:
        dfs.append(_read_increments(warehouse, warehouse.category_increments))
    view = _sum_counters(dfs, "category_desc", keys, "in_batch")
    return view.filter(F.col("in_batch") | (F.col("live_increments") != 0)).drop(
        "in_batch"
    )


def user_view(
    warehouse: Warehouse, keys: DataFrame | None = None, live: bool = True
) -> DataFrame:
    """Return the per-user equivalent of ``category_view``, including the batch scores.

    The batch table contains only scored buyers. Other users have null scores and live counts only, which a reload
    never retires.
    """
    dfs = [
        _build_baseline(
            warehouse.user_behavior_count_score,
            warehouse.retired_users,
            others_too=False,
        )
    ]
    if live:
        dfs.append(_read_increments(warehouse, warehouse.user_increments))
    return _sum_counters(dfs, "user_id", keys, *SCORE_COLUMNS)


def answer_requests(warehouse: Warehouse, requests: DataFrame, route: str) -> DataFrame:
    """Look up the requests for the ``category`` or ``user`` route. Only the requested users are aggregated."""
    if route == "category":
        return searches.lookup_requests(requests, route, category_view(warehouse))
    requested_keys = searches.get_requested_keys(
        searches.route_requests(requests), route
    )
    return searches.lookup_requests(
        requests, route, user_view(warehouse, requested_keys)
    )


def search(warehouse: Warehouse, category: str = "", user_id: str = "") -> DataFrame:
    """Look up one key as display text. ``category`` takes precedence over ``user_id``; passing neither returns no rows.

    The key filter is pushed down to the view's sorted files, so little data is scanned.
    """
    if category:
        return searches.lookup_single_key(
            category, "category", category_view(warehouse)
        )
    return searches.lookup_single_key(user_id, "user", user_view(warehouse))


def quarantine(warehouse: Warehouse) -> DataFrame:
    """Return the rejected live messages that have not been recovered by a redrive."""
    return warehouse.rejected_messages.read().join(
        warehouse.recovered_messages.read(), list(MESSAGE_KEY), "left_anti"
    )


def redrive_quarantined(warehouse: Warehouse, category_names: DataFrame) -> DataFrame:
    """Reprocess quarantined messages whose category now resolves, and return recovered counts per description.

    A single append both removes them from quarantine and adds them to the serving views, so the redrive is
    atomic and idempotent.
    """
    pending = quarantine(warehouse).filter(F.col("reason") == "unknown_category")
    increments = messages.to_increments(
        messages.resolve_categories(messages.decode(pending), category_names)
    )
    recovered = warehouse.recovered_messages.append(increments, uuid.uuid4().hex)
    return recovered.groupBy("category_desc").agg(
        F.count("*").alias("recovered"), *sum_columns(*BEHAVIORS)
    )


def reconcile_live_counts(
    warehouse: Warehouse, retained_messages: DataFrame
) -> DataFrame:
    """Reconcile stored increments and rejects against a recount of the retained messages, by message hour.

    Every counter is compared per description and per user; ``wrong_descriptions`` and ``wrong_users`` count the
    mismatched keys. An hour is not ``balanced`` if the streaming job dropped, duplicated or misattributed messages,
    has not consumed them all yet, or has rejects that a redrive would now recover. The recount uses the current
    category mapping, so hours before a category was renamed also show mismatches.
    """
    resolved = messages.resolve_categories(
        messages.decode(retained_messages), warehouse.category_id_desc.read()
    )
    hour = round_down(F.unix_seconds("msg_time"), HOUR).alias("hour_second")
    entry_type = F.col("book")
    counter_keys = F.create_map(
        F.lit("descriptions"), "category_desc", F.lit("users"), "user_id"
    )
    keys_by_type = F.when(F.col("reason").isNull(), counter_keys).otherwise(
        F.create_map(F.lit("rejects"), F.lit(""))
    )
    expected_df = resolved.select(
        hour,
        F.explode(keys_by_type).alias("book", "key"),
        *flag_increments(),
        F.lit(1).alias("sign"),
    )
    stored_by_type = {
        "descriptions": _read_increments(
            warehouse, warehouse.category_increments
        ).withColumnRenamed("category_desc", "key"),
        "users": _read_increments(
            warehouse, warehouse.user_increments
        ).withColumnRenamed("user_id", "key"),
        "rejects": quarantine(warehouse).select(hour),
    }
    actual_dfs = (
        df.withColumns({"book": F.lit(name), "sign": F.lit(-1)})
        for name, df in stored_by_type.items()
    )
    entries = _union_all([expected_df, *actual_dfs])

    is_expected = F.col("sign") == 1
    metrics = {
        "messages": F.count_if(is_expected & (entry_type != "users")),
        "due_increments": total(
            F.when(is_expected & (entry_type == "descriptions"), counter_total())
        ),
        "due_rejects": F.count_if(is_expected & (entry_type == "rejects")),
        "stored_increments": total(
            F.when(~is_expected & (entry_type == "descriptions"), counter_total())
        ),
        "stored_rejects": F.count_if(~is_expected & (entry_type == "rejects")),
    }
    has_mismatch = (
        F.greatest(*(F.abs(total(F.col("sign") * F.col(name))) for name in BEHAVIORS))
        > 0
    )
    metrics |= {
        f"wrong_{name}": ((entry_type == name) & has_mismatch).cast("long")
        for name in ("descriptions", "users")
    }
    per_key = entries.groupBy("hour_second", "book", "key").agg(
        *(expr.alias(name) for name, expr in metrics.items())
    )
    is_balanced = F.expr(
        "wrong_descriptions = 0 AND wrong_users = 0 AND due_rejects = stored_rejects"
    )
    return (
        per_key.groupBy("hour_second")
        .agg(*sum_columns(*metrics))
        .withColumn("balanced", is_balanced)
    )
