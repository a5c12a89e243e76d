"""Definitions of all warehouse tables, stored under one root directory on shared storage."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from shoptrail.domain import BEHAVIORS, MESSAGE_KEY
from shoptrail.sources.tables import Table
from shoptrail.sources.topics import MESSAGE_SCHEMA

_IDS = "user_id string, item_id string, category_id string"
_EVENT = "behavior_type string, behavior_timestamp int, behavior_date string, day date"
_COUNTERS = "pv bigint, fav bigint, cart bigint, buy bigint"
_RECENCY = "r int, r_rank int, r_score int"
_SCORES = f"{_RECENCY}, f bigint, f_rank int, f_score int, score int"
_MESSAGE_KEY = "msg_partition int, msg_offset bigint"
_DIMENSION_COLUMNS = "source_id string, member_key bigint, first_load int"
_SEARCH_KEY = "route string, searched string"
_SUM_COUNTERS = dict.fromkeys(BEHAVIORS, F.sum)


class Warehouse:
    """The batch, serving and streaming tables of one shop, along with their stream checkpoints.

    Batch jobs and streams write to separate tables, which the serving views merge on read. A batch reload
    therefore never disrupts a running stream or loses its increments.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.tables: dict[str, Table] = {}
        table = self._declare

        # Written by the batch jobs.
        self.behavior = table("behavior", f"{_IDS}, {_EVENT}", partition_by=["day"])
        self.category = table("category", "code string, name string")
        self.category_behavior = table(
            "category_behavior",
            f"{_IDS}, category_desc string, {_EVENT}",
            partition_by=["day"],
        )
        self.category_id_desc = table(
            "category_id_desc",
            "category_id string, category_desc string",
            key=["category_id"],
        )
        self.category_behavior_sum = table(
            "category_behavior_sum",
            f"category_desc string, {_COUNTERS}",
            key=["category_desc"],
        )
        self.user_behavior_count = table(
            "user_behavior_count",
            f"user_id string, {_COUNTERS}",
            key=["user_id"],
            merge=_SUM_COUNTERS,
        )
        self.user_score_merge = table(
            "user_score_merge", f"user_id string, {_SCORES}", key=["user_id"]
        )
        self.user_behavior_count_score = table(
            "user_behavior_count_score",
            f"user_id string, {_COUNTERS}, {_RECENCY}, f int, f_rank int, f_score int, score int",
            key=["user_id"],
            searched=True,
        )
        self.score_history = table(
            "score_history",
            f"anchor_day date, user_id string, {_SCORES}",
            key=["user_id"],
            partition_by=["anchor_day"],
            compact_after=0,
        )
        self.rejected_lines = table(
            "rejected_lines",
            "line_id bigint, file_name string, reason string, line_text string",
        )
        self.visitor_sketches = table(
            "visitor_sketches", "day date, source string, pv bigint, users binary"
        )
        self.days_found = table(
            "days_found", "day date, row_count bigint, in_range boolean"
        )
        self.types_found = table(
            "types_found", "behavior_type string, row_count bigint, is_known boolean"
        )
        # Streaming increments that a reload has already merged into the batch counters, summed per key.
        self.retired_categories = table(
            "retired_categories",
            f"category_desc string, {_COUNTERS}",
            key=["category_desc"],
        )
        self.retired_users = table(
            "retired_users",
            f"user_id string, {_COUNTERS}",
            key=["user_id"],
            searched=True,
        )

        # Written by the BI export.
        self.user_dimension = table(
            "user_dimension", _DIMENSION_COLUMNS, key=["source_id"]
        )
        self.item_dimension = table(
            "item_dimension", _DIMENSION_COLUMNS, key=["source_id"]
        )
        self.category_dimension = table(
            "category_dimension",
            f"{_DIMENSION_COLUMNS}, category_desc string",
            key=["source_id"],
        )
        self.behavior_facts = table(
            "behavior_facts",
            "user_key bigint, item_key bigint, category_key bigint, "
            "behavior_type string, behavior_timestamp bigint, day date",
            partition_by=["day"],
        )

        # Written by the streaming jobs.
        self.category_increments = table(
            "category_increments",
            f"hour_second bigint, category_desc string, {_COUNTERS}",
            key=["category_desc", "hour_second"],
            merge=_SUM_COUNTERS,
        )
        self.user_increments = table(
            "user_increments",
            f"hour_second bigint, user_id string, {_COUNTERS}",
            key=["user_id", "hour_second"],
            merge=_SUM_COUNTERS,
            searched=True,
        )
        self.rejected_messages = table(
            "rejected_messages", f"{MESSAGE_SCHEMA}, reason string, note string"
        )
        self.receipts = table(
            "receipts",
            f"{_MESSAGE_KEY}, outcome string, category_desc string, note string",
            key=MESSAGE_KEY,
        )
        self.archive = table(
            "archive",
            f"{_MESSAGE_KEY}, {_IDS}, behavior_type string, behavior_timestamp bigint, "
            "behavior_date string, day date",
            partition_by=["day"],
        )
        self.first_copies = table(
            "first_copies", "sent_micros bigint, msg_value string", key=["sent_micros"]
        )
        self.trend_leaders = table(
            "trend_leaders",
            "window_second bigint, item_id string, view_count bigint",
            key=["window_second", "item_id"],
            merge={"view_count": F.max},
        )
        self.visit_slots = table(
            "visit_slots",
            f"user_id string, slot bigint, start bigint, end bigint, record_count bigint, {_COUNTERS}",
            key=["user_id", "slot"],
            merge={
                "start": F.min,
                "end": F.max,
                "record_count": F.sum,
                **_SUM_COUNTERS,
            },
        )
        self.cart_waits = table(
            "cart_waits",
            f"{_MESSAGE_KEY}, user_id string, item_id string, wait_micros bigint",
            key=[*MESSAGE_KEY, "user_id", "item_id"],
            merge={"wait_micros": F.min},
        )
        self.daily_traffic = table(
            "daily_traffic",
            f"day date, row_count bigint, {_COUNTERS}, uv bigint",
            key=["day"],
            merge={"row_count": F.sum, **_SUM_COUNTERS, "uv": F.sum},
        )
        self.search_increments = table(
            "search_increments",
            f"sent_micros bigint, {_SEARCH_KEY}, {_COUNTERS}",
            key=["sent_micros", "route", "searched"],
            merge=_SUM_COUNTERS,
        )
        self.search_totals = table(
            "search_totals",
            f"{_SEARCH_KEY}, {_COUNTERS}",
            key=["route", "searched"],
            merge=_SUM_COUNTERS,
        )
        self.search_answers = table(
            "search_answers",
            f"request_id bigint, {_SEARCH_KEY}, found boolean, {_COUNTERS}, score int, sent_micros bigint",
            key=["sent_micros", "request_id", "route", "searched"],
            merge={"found": F.max, **_SUM_COUNTERS, "score": F.max},
        )
        self.freshness = table(
            "freshness",
            "batch_no bigint, msg_partition int, batch_messages bigint, served_messages bigint, "
            "served_offset bigint, head_offset bigint, messages_behind bigint, seconds_behind double, "
            "seconds_behind_before double, served_micros bigint, measured_at timestamp",
        )

        # Written by the redrive of rejected messages.
        self.recovered_messages = table(
            "recovered_messages",
            f"{_MESSAGE_KEY}, hour_second bigint, category_desc string, user_id string, {_COUNTERS}",
        )

    def checkpoint(self, job: str) -> str:
        """Return a streaming job's checkpoint path. Checkpoints and tables must be kept or dropped together."""
        return f"{self.root}/checkpoints/{job}"

    def table(self, name: str) -> Table:
        """Look up a table by name."""
        if name not in self.tables:
            raise ValueError(
                f"no table is called {name!r}; there are: {', '.join(self.tables)}"
            )
        return self.tables[name]

    def create_views(self) -> None:
        """Register each table's current snapshot as a temporary view of the same name."""
        for name, table in self.tables.items():
            table.read().createOrReplaceTempView(name)

    def _declare(self, name: str, schema: str, **table_options) -> Table:
        self.tables[name] = Table(
            self.spark, f"{self.root}/{name}", schema, **table_options
        )
        return self.tables[name]
