"""Batch lookups of category or user totals for search requests. Keys must match exactly."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.domain import BEHAVIORS, MICROS_PER_SECOND, MINUTE, SCORE_COLUMNS
from shoptrail.functions.text import format_display_number, all_non_empty
from shoptrail.functions.times import utc_day
from shoptrail.operators.joins import join_lookup
from shoptrail.operators.ordered import aggregate_as_of
from shoptrail.operators.ranking import top_n

_SEARCH_KEY = ["route", "searched"]
# For each route: the request field, the view's join key and the columns to display.
_REQUEST_FIELD = {"category": "category", "user": "user_id"}
_VIEW_KEY = {"category": "category_desc", "user": "user_id"}
_DISPLAY_COLUMNS = {"category": BEHAVIORS, "user": (*BEHAVIORS, *SCORE_COLUMNS)}


def route_requests(requests: DataFrame) -> DataFrame:
    """Derive each request's ``route`` and ``searched`` key. A non-empty category takes precedence over a user id."""
    route = (
        F.when(all_non_empty("category"), "category")
        .when(all_non_empty("user_id"), "user")
        .otherwise("none")
    )
    search_key = F.when(all_non_empty("category"), F.col("category")).when(
        all_non_empty("user_id"), F.col("user_id")
    )
    return requests.select(
        "request_id", "requested_at", route.alias("route"), search_key.alias("searched")
    )


def with_route_key(df: DataFrame, route: str) -> DataFrame:
    """Key category or user rows by ``route`` and ``searched`` to match the output of ``route_requests``."""
    return df.withColumn("route", F.lit(route)).withColumnRenamed(
        _VIEW_KEY[route], "searched"
    )


def _display_columns(route: str) -> list[Column]:
    return [
        F.col("pv").isNotNull().alias("found"),
        *(format_display_number(name).alias(name) for name in _DISPLAY_COLUMNS[route]),
    ]


def get_requested_keys(requests: DataFrame, route: str) -> DataFrame:
    """Return a route's distinct keys from ``route_requests`` output, using the view's key column name."""
    return (
        requests.filter(F.col("route") == route)
        .select(F.col("searched").alias(_VIEW_KEY[route]))
        .distinct()
    )


def lookup_requests(requests: DataFrame, route: str, view: DataFrame) -> DataFrame:
    """Look up a route's requests in its view and return the metrics formatted for display."""
    routed_requests = route_requests(requests).filter(F.col("route") == route)
    return join_lookup(
        routed_requests, with_route_key(view, route).drop("route"), ["searched"], "left"
    ).select(
        "request_id",
        F.col("searched").alias(_REQUEST_FIELD[route]),
        *_display_columns(route),
    )


def lookup_single_key(search_key: str, route: str, view: DataFrame) -> DataFrame:
    """Look up one key like ``lookup_requests``, using a filter instead of a join. An empty key returns no rows."""
    match = view.filter(F.col(_VIEW_KEY[route]) == search_key).agg(
        *(F.max(name).alias(name) for name in _DISPLAY_COLUMNS[route])
    )
    field = _REQUEST_FIELD[route]
    return match.select(
        F.lit(search_key).alias(field), *_display_columns(route)
    ).filter(all_non_empty(field))


def compute_totals_as_of_search(
    searches: DataFrame, opening_totals: DataFrame, increments: DataFrame
) -> DataFrame:
    """Compute point-in-time totals for routed searches: opening totals plus increments sent up to the search time.

    ``opening_totals`` and ``increments`` are keyed by ``with_route_key``. Counts are null if the key is in neither.
    """
    probes = searches.withColumn("sent_micros", F.unix_micros("requested_at"))
    live_totals = aggregate_as_of(
        probes,
        increments,
        _SEARCH_KEY,
        "sent_micros",
        MINUTE * MICROS_PER_SECOND,
        dict.fromkeys(BEHAVIORS, F.sum),
    )
    baseline = opening_totals.withColumnsRenamed(
        {name: f"opening_{name}" for name in BEHAVIORS}
    )
    totals = {
        name: F.coalesce(
            F.col(f"opening_{name}") + F.col(name), f"opening_{name}", name
        )
        for name in BEHAVIORS
    }
    return (
        join_lookup(live_totals, baseline, _SEARCH_KEY, "left")
        .withColumns(totals)
        .drop(*(f"opening_{name}" for name in BEHAVIORS))
    )


def build_hit_report(
    requests: DataFrame,
    category_view: DataFrame,
    user_view: DataFrame,
    known_users: DataFrame,
) -> DataFrame:
    """Count searches and distinct keys per day, route and outcome.

    ``not_served`` marks a user who is in ``known_users`` but missing from the user view, because that
    view contains only scored buyers and users with live activity.
    """
    served = F.lit(True).alias("served")
    key_outcomes = (
        with_route_key(category_view, "category")
        .select(*_SEARCH_KEY, served)
        .union(with_route_key(user_view, "user").select(*_SEARCH_KEY, served))
        .union(with_route_key(known_users, "user").select(*_SEARCH_KEY, F.lit(False)))
        .groupBy(*_SEARCH_KEY)
        .agg(
            F.when(F.bool_or("served"), "found")
            .otherwise("not_served")
            .alias("outcome")
        )
    )
    # Pre-aggregate to avoid join skew: even a hot key has only one row per day.
    request_counts = (
        route_requests(requests)
        .groupBy(utc_day(F.unix_seconds("requested_at")).alias("day"), *_SEARCH_KEY)
        .count()
    )
    return (
        request_counts.join(key_outcomes, _SEARCH_KEY, "left")
        .fillna({"outcome": "missing"})
        .groupBy("day", "route", "outcome")
        .agg(
            F.sum("count").alias("requests"), F.count("searched").alias("distinct_keys")
        )
    )


def _normalize_spelling(column: str) -> Column:
    return F.lower(F.trim(column))


def _with_deletion_variants(df: DataFrame, column: str) -> DataFrame:
    """Explode ``column`` into ``spelling`` variants: the normalized text and each single-character deletion."""
    text = _normalize_spelling(column)
    deletion_pos = F.col("gap")
    variant = F.overlay(text, F.lit(""), deletion_pos, F.lit(1))
    exploded = df.withColumn("gap", F.explode(F.sequence(F.lit(1), F.length(text) + 1)))
    return exploded.select(*df.columns, variant.alias("spelling")).distinct()


def suggest_corrections(requests: DataFrame, category_view: DataFrame) -> DataFrame:
    """Return each unmatched category query with a suggested description, if any, in ``meant``.

    Uses symmetric delete matching: after trimming and lowercasing, a description matches if deleting at most one
    character from each string makes them equal. This covers an insertion, deletion, substitution or transposition
    with an equi-join instead of a cross join. Descriptions that differ only in Unicode form match with zero
    edits. Candidates are ranked by fewest ``edits``, then most views.
    """
    known_categories = category_view.select("category_desc", "pv")
    unmatched_queries = (
        requests.filter(all_non_empty("category"))
        .groupBy("category")
        .agg(F.count("*").alias("requests"))
        .join(
            known_categories, F.col("category") == F.col("category_desc"), "left_anti"
        )
    )
    query_length = F.length(_normalize_spelling("category"))
    desc_length = F.length(_normalize_spelling("category_desc"))
    eligible_queries = unmatched_queries.select("category").filter(
        query_length <= known_categories.agg(F.max(desc_length) + 1).scalar()
    )
    matches = (
        _with_deletion_variants(eligible_queries, "category")
        .transform(
            join_lookup,
            _with_deletion_variants(known_categories, "category_desc"),
            ["spelling"],
        )
        .withColumn("edits", query_length + desc_length - 2 * F.length("spelling"))
    )
    collated_keys = [
        F.collate(_normalize_spelling(name), "UNICODE")
        for name in ("category", "category_desc")
    ]
    unicode_matches = unmatched_queries.join(
        known_categories, collated_keys[0] == collated_keys[1]
    ).withColumn("edits", F.lit(0))
    matches = matches.unionByName(unicode_matches, allowMissingColumns=True)
    best_matches = top_n(
        matches, ["edits", F.desc("pv"), "category_desc"], 1, ["category"]
    )
    return unmatched_queries.join(
        best_matches.select("category", F.col("category_desc").alias("meant"), "edits"),
        "category",
        "left",
    )
