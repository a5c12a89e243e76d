"""Answer a stream of search requests while live messages update the totals.

Each search is answered immediately from the messages received so far. Late-arriving messages sent before the
search are then applied to its stored answer. Answers therefore converge to the totals as of the search time,
regardless of how the two sources are split into micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoptrail.analytics import messages
from shoptrail.analytics.searches import (
    get_requested_keys,
    with_route_key,
    route_requests,
    compute_totals_as_of_search,
)
from shoptrail.domain import BEHAVIORS, MICROS_PER_SECOND, MINUTE
from shoptrail.functions.counters import counter_total, sum_columns
from shoptrail.jobs.serving import category_view, user_view
from shoptrail.operators.joins import join_lookup
from shoptrail.operators.ordered import aggregate_as_of
from shoptrail.session import cached
from shoptrail.sources.topics import Topic
from shoptrail.sources.warehouse import Warehouse
from shoptrail.streaming.runner import (
    DEFAULT_INTERVAL,
    MicroBatch,
    read_topic_stream,
    on_resolved_messages,
    start_stream,
)

_JOB = "searches"
_SEARCH_KEYS = ["route", "searched"]


def _compute_initial_answers(warehouse: Warehouse, searches: DataFrame) -> DataFrame:
    """Answer new searches. Only increments sent after the earliest search are read individually."""
    earliest_micros = searches.agg(F.unix_micros(F.min("requested_at"))).first()[0]
    recent_increments = warehouse.search_increments.read(merged=False).filter(
        F.col("sent_micros") > F.lit(earliest_micros)
    )
    negated_increments = recent_increments.select(
        *_SEARCH_KEYS, *((-F.col(name)).alias(name) for name in BEHAVIORS)
    )
    prior_totals = warehouse.search_totals.read(merged=False).unionByName(
        negated_increments
    )
    partial_totals = join_lookup(
        prior_totals,
        searches.select(*_SEARCH_KEYS).distinct(),
        _SEARCH_KEYS,
        "left_semi",
    )
    for route, view in (("category", category_view), ("user", user_view)):
        batch_totals = with_route_key(
            view(warehouse, get_requested_keys(searches, route), live=False), route
        )
        partial_totals = partial_totals.unionByName(
            batch_totals.withColumn("in_batch", F.lit(True)), allowMissingColumns=True
        )
    batch_aggs = (F.max(name).alias(name) for name in ("score", "in_batch"))
    baseline_totals = partial_totals.groupBy(*_SEARCH_KEYS).agg(
        *sum_columns(*BEHAVIORS), *batch_aggs
    )
    return compute_totals_as_of_search(
        searches,
        baseline_totals.filter(F.col("in_batch") | (counter_total() > 0)),
        recent_increments,
    )


def _compute_answer_deltas(warehouse: Warehouse, increments: DataFrame) -> DataFrame:
    """Compute corrections to stored answers. Only answers at or after the earliest new increment are read."""
    earliest_micros = increments.agg(F.min("sent_micros")).first()[0]
    stored_answers = warehouse.search_answers.read().filter(
        F.col("sent_micros") >= F.lit(earliest_micros)
    )
    answer_keys = stored_answers.select("request_id", *_SEARCH_KEYS, "sent_micros")
    deltas = aggregate_as_of(
        answer_keys,
        increments,
        _SEARCH_KEYS,
        "sent_micros",
        MINUTE * MICROS_PER_SECOND,
        dict.fromkeys(BEHAVIORS, F.sum),
    )
    return deltas.dropna(subset="pv")


def _answer_searches(batch: MicroBatch) -> None:
    warehouse = batch.warehouse
    with cached(batch.rows):
        route_keys = F.stack(
            F.lit(2), F.lit("category"), "category_desc", F.lit("user"), "user_id"
        ).alias(*_SEARCH_KEYS)
        keyed_increments = messages.to_increments(batch.rows).select(
            "sent_micros", route_keys, *BEHAVIORS
        )
        increments = batch.append(warehouse.search_increments, keyed_increments)
        batch.append(warehouse.search_totals, increments)

        searches = batch.rows.filter(F.col("searched").isNotNull()).select(
            "request_id", "requested_at", *_SEARCH_KEYS
        )
        corrections = _compute_answer_deltas(warehouse, increments)
        answers = _compute_initial_answers(warehouse, searches).unionByName(
            corrections, allowMissingColumns=True
        )
        batch.append(
            warehouse.search_answers,
            answers.withColumn("found", F.col("pv").isNotNull()),
        )


def start_live_searches(
    warehouse: Warehouse,
    topic: Topic,
    requests: DataFrame,
    interval: float | None = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Start a stream that writes answers to ``search_answers``. Requests without a search key are skipped.

    The job aggregates the topic into its own tables, so it can run before, after or alongside the live job.
    """
    records = messages.decode(read_topic_stream(warehouse, topic, _JOB))
    events = records.unionByName(route_requests(requests), allowMissingColumns=True)
    return start_stream(
        events, warehouse, _JOB, on_resolved_messages([_answer_searches]), interval
    )
