"""Command-line interface with one subcommand per job. ``shoptrail COMMAND --help`` describes each."""

from __future__ import annotations

import argparse
import inspect
import logging
import time
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from shoptrail.analytics import messages
from shoptrail.analytics.categories import get_latest_names
from shoptrail.domain import BEHAVIORS, EXPORT_DAYS, DayRange
from shoptrail.jobs import batch, deliveries, exports, scores, serving, star
from shoptrail.jobs.whole_shop import run_end_to_end
from shoptrail.plans import catalog
from shoptrail.session import build_session
from shoptrail.sources.csv_files import read_behavior_csv, read_category_csv
from shoptrail.sources.inputs import SCHEMAS
from shoptrail.sources.topics import open_topic, stream_parquet
from shoptrail.sources.warehouse import Warehouse
from shoptrail.streaming import carts, counters, trending, visits
from shoptrail.streaming.csv_intake import start_csv_intake
from shoptrail.streaming.freshness import freshness_monitor
from shoptrail.streaming.live_searches import start_live_searches
from shoptrail.streaming.resends import start_resend_filter
from shoptrail.streaming.runner import DEFAULT_INTERVAL, parallel_steps, start_live_job

log = logging.getLogger(__name__)

# Micro-batch steps the streaming job can run, selected with --keep.
LIVE_STEPS = {
    "categories": counters.count_categories,
    "users": counters.count_users,
    "rejects": counters.set_aside_rejects,
    "archive": counters.archive_behaviors,
    "receipts": counters.keep_receipts,
    "visits": visits.track_visits,
    "sample": counters.print_sample,
}
DEFAULT_LIVE_STEPS = ["categories", "users", "rejects", "archive"]

# Views computed on read, available to the ``sql`` command alongside the stored tables.
VIEWS = {
    "category_view": serving.category_view,
    "user_view": serving.user_view,
    "quarantine": serving.quarantine,
    "score_history": scores.score_history,
    "trending_items": trending.trending_items,
    "live_sessions": visits.live_sessions,
    "cart_outcomes": carts.cart_outcomes,
}


def refresh(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rebuild every batch and serving table from the behavior and category CSV files."""
    warehouse = Warehouse(spark, args.warehouse)
    totals = batch.run_full_refresh(
        warehouse, args.behaviors, args.categories, args.days, args.anchor
    )
    warehouse.days_found.read().orderBy("day").show(args.rows)
    warehouse.types_found.read().orderBy("behavior_type").show(args.rows)
    print(f"users: {batch.count_stored_users(warehouse)}")
    return totals


def run_all(spark: SparkSession, args: Namespace) -> DataFrame:
    """Refresh from the CSV files, publish and count the forms, and answer the search requests. Idempotent."""
    forms = spark.read.schema(SCHEMAS["submit_requests"]).parquet(args.forms)
    requests = spark.read.schema(SCHEMAS["lookup_requests"]).parquet(args.requests)
    warehouse = Warehouse(spark, args.warehouse)
    topic = open_topic(args.topic)
    return run_end_to_end(
        warehouse, args.behaviors, args.categories, topic, forms, requests, args.days
    )


def deliver(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge a late-arriving CSV delivery into the behavior table and the user counters."""
    warehouse = Warehouse(spark, args.warehouse)
    before = deliveries.read_behavior_parts(warehouse)
    delivery_df = deliveries.stage_delivery(spark, args.behaviors, args.days)
    deliveries.apply_delivery(warehouse, delivery_df, args.name)
    return deliveries.build_merge_report(
        before, delivery_df, deliveries.read_behavior_parts(warehouse)
    ).orderBy("day")


def rebuild(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rebuild the serving tables from the stored behavior table so that searches reflect newly added rows."""
    warehouse = Warehouse(spark, args.warehouse)
    batch.rebuild_derived_tables(warehouse, args.anchor)
    return batch.compute_control_totals(warehouse)


def rename(spark: SparkSession, args: Namespace) -> DataFrame:
    """Upsert names from a newer category file into the lookup table used by the streaming job."""
    new_names = get_latest_names(read_category_csv(spark, args.categories))
    return (
        deliveries.upsert_names(Warehouse(spark, args.warehouse), new_names)
        .groupBy("outcome")
        .count()
    )


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill buyer score snapshots as of the start of each day in the range."""
    warehouse = Warehouse(spark, args.warehouse)
    scores.backfill_scores(
        warehouse, warehouse.behavior.read(), warehouse.category.read(), args.days
    )


def publish(spark: SparkSession, args: Namespace) -> None:
    """Publish a Parquet table of submitted forms to the topic. Forms with a missing ID are rejected."""
    forms = spark.read.schema(SCHEMAS["submit_requests"]).parquet(args.forms)
    open_topic(args.topic).publish(messages.encode_forms(forms))


def submit(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish one behavior message to the topic."""
    checkboxes = ["1" if behavior in args.did else None for behavior in BEHAVIORS]
    form = (
        time.time_ns(),
        datetime.now(UTC),
        args.user_id,
        args.item_id,
        args.category_id,
        *checkboxes,
    )
    message = messages.encode_forms(
        spark.createDataFrame([form], SCHEMAS["submit_requests"])
    )
    open_topic(args.topic).publish(message)
    return message


def replay(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read the topic from the earliest offset and decode it into typed records."""
    return messages.decode(open_topic(args.topic).read(spark))


def live(spark: SparkSession, args: Namespace) -> None:
    """Stream the topic into the live tables, resuming from the named job's checkpoint."""
    topic = open_topic(args.topic)
    steps = [
        parallel_steps(
            *(step for name, step in LIVE_STEPS.items() if name in args.keep)
        )
    ]
    if args.monitor:
        steps.append(freshness_monitor(topic))
    job = start_live_job(
        Warehouse(spark, args.warehouse),
        topic,
        steps,
        args.job,
        args.start,
        args.interval,
    )
    job.awaitTermination()


def drop_resends(spark: SparkSession, args: Namespace) -> None:
    """Stream the topic into the first_copies table, deduplicating producer retries."""
    start_resend_filter(
        Warehouse(spark, args.warehouse), open_topic(args.topic), args.interval
    ).awaitTermination()


def track_trending(spark: SparkSession, args: Namespace) -> None:
    """Track the most viewed items per hour for the trending_items view."""
    trending.start_trending(
        Warehouse(spark, args.warehouse), open_topic(args.topic), args.interval
    ).awaitTermination()


def track_carts(spark: SparkSession, args: Namespace) -> None:
    """Match streaming cart events to subsequent purchases for the cart_outcomes view."""
    job = carts.start_cart_matching(
        Warehouse(spark, args.warehouse), open_topic(args.topic), args.interval
    )
    job.awaitTermination()


def intake(spark: SparkSession, args: Namespace) -> None:
    """Ingest behavior CSV files as they land in a directory and update the daily traffic metrics."""
    job = start_csv_intake(
        Warehouse(spark, args.warehouse),
        args.behaviors,
        args.days,
        interval=args.interval,
    )
    job.awaitTermination()


def search(spark: SparkSession, args: Namespace) -> DataFrame:
    """Look up the serving totals for one category description or one user."""
    return serving.search(Warehouse(spark, args.warehouse), args.category, args.user)


def answer(spark: SparkSession, args: Namespace) -> DataFrame:
    """Answer the category searches or the user searches in a Parquet table of requests."""
    requests = spark.read.schema(SCHEMAS["lookup_requests"]).parquet(args.requests)
    return serving.answer_requests(
        Warehouse(spark, args.warehouse), requests, args.route
    )


def live_answers(spark: SparkSession, args: Namespace) -> None:
    """Stream requests from a Parquet directory and write results as of each request time to search_answers."""
    requests = stream_parquet(spark, args.requests, SCHEMAS["lookup_requests"])
    job = start_live_searches(
        Warehouse(spark, args.warehouse),
        open_topic(args.topic),
        requests,
        args.interval,
    )
    job.awaitTermination()


def reload(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge archived messages from before an hour-aligned cutoff into the batch counters and scores."""
    warehouse = Warehouse(spark, args.warehouse)
    for job in (batch.reload_categories, batch.reload_users):
        job(warehouse, warehouse.behavior.read(), warehouse.category.read(), args.cut)
    return serving.category_view(warehouse)


def redrive(spark: SparkSession, args: Namespace) -> DataFrame:
    """Reprocess quarantined messages whose category is now in the lookup table."""
    warehouse = Warehouse(spark, args.warehouse)
    return serving.redrive_quarantined(warehouse, warehouse.category_id_desc.read())


def rescore(spark: SparkSession, args: Namespace) -> DataFrame:
    """Recompute the served buyer scores, including archived streaming purchases in the date range."""
    warehouse = Warehouse(spark, args.warehouse)
    scores_df = scores.rescore(
        warehouse, warehouse.behavior.read(), warehouse.category.read(), args.days
    )
    batch.build_user_serving_table(warehouse)
    return scores_df


def audit(spark: SparkSession, args: Namespace) -> DataFrame:
    """Reconcile stored increments and rejects against a recount of the topic, listing mismatched hours first."""
    report_df = serving.reconcile_live_counts(
        Warehouse(spark, args.warehouse), open_topic(args.topic).read(spark)
    )
    return report_df.orderBy("balanced", "hour_second")


def export(spark: SparkSession, args: Namespace) -> None:
    """Export tables to a database in the session catalog, bucketed by their keys."""
    exports.export_tables(
        Warehouse(spark, args.warehouse), args.database, args.tables, args.buckets
    )


def load_facts(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load stored and archived behaviors into the fact table and its dimensions."""
    warehouse = Warehouse(spark, args.warehouse)
    behaviors = warehouse.behavior.read().unionByName(
        warehouse.archive.read(), allowMissingColumns=True
    )
    star.load_facts(warehouse, behaviors, warehouse.category_id_desc.read(), args.load)
    return (
        star.read_dimension_members(warehouse)
        .groupBy("dimension", "first_load")
        .count()
    )


def preview(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show five rows of a parsed CSV input or a stored table."""
    if args.what == "behavior_csv":
        return read_behavior_csv(spark, args.path).limit(5)
    if args.what == "category_csv":
        return read_category_csv(spark, args.path).drop("line_no").limit(5)
    return Warehouse(spark, args.path).table(args.what).preview()


def sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a Spark SQL query on the warehouse's tables and views."""
    warehouse = Warehouse(spark, args.warehouse)
    warehouse.create_views()
    for name, view in VIEWS.items():
        view(warehouse).createOrReplaceTempView(name)
    return spark.sql(args.query)


def obsolete(spark: SparkSession, args: Namespace) -> None:
    """List directories superseded by newer writes, for a retention job to remove."""
    for table in Warehouse(spark, args.warehouse).tables.values():
        for folder in table.obsolete_folders():
            print(folder)


def query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a named query on a directory of raw Parquet tables."""
    return catalog.QUERIES[args.name](spark, args.data_dir)


def _day_range(text: str) -> DayRange:
    first, _, last = text.partition("..")
    return DayRange(date.fromisoformat(first), date.fromisoformat(last or first))


def _epoch_second(text: str) -> int:
    dt = datetime.fromisoformat(text)
    return int(dt.replace(tzinfo=dt.tzinfo or UTC).timestamp())


def _setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


# Help text for positional arguments shared by several commands.
_PATH_OPTION_HELP = {
    "warehouse": "root folder of the stored tables",
    "behaviors": "behavior CSV file or folder",
    "categories": "category CSV file or folder",
    "forms": "Parquet table of submitted forms",
    "requests": "Parquet table of searches",
    "query": "a Spark SQL query",
    "topic": "kafka://brokers/name, or a folder that stands in for a topic",
}


def _add_days_argument(
    command: argparse.ArgumentParser, default: DayRange | None = None
) -> None:
    command.add_argument(
        "--days",
        type=_day_range,
        default=default,
        required=default is None,
        help="UTC days as FIRST..LAST",
    )


def _add_trigger_arguments(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--interval",
        type=float,
        default=DEFAULT_INTERVAL,
        help="seconds between micro-batches",
    )
    command.add_argument(
        "--once",
        dest="interval",
        action="store_const",
        const=None,
        help="work off what has arrived, then end",
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Each subcommand stores its handler in ``args.run``."""
    parser = argparse.ArgumentParser(
        prog="shoptrail",
        description="Batch and live analytics for a shop's clickstream.",
    )
    parser.add_argument(
        "--conf",
        type=_setting,
        action="append",
        default=[],
        help="a Spark setting as KEY=VALUE",
    )
    parser.add_argument(
        "--rows", type=int, default=20, help="how many rows of the result to print"
    )
    parser.add_argument(
        "--output", help="write the whole result as Parquet to this new folder instead"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add(
        run: Callable[[SparkSession, Namespace], DataFrame | None], *arg_names: str
    ) -> argparse.ArgumentParser:
        name = run.__name__.replace("_", "-")
        description = inspect.getdoc(run)
        command = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        command.set_defaults(run=run)
        for arg_name in arg_names:
            command.add_argument(arg_name, help=_PATH_OPTION_HELP.get(arg_name))
        return command

    command = add(refresh, "warehouse", "behaviors", "categories")
    _add_days_argument(command, EXPORT_DAYS)
    command.add_argument(
        "--anchor", type=date.fromisoformat, help="day to which recency is measured"
    )

    _add_days_argument(
        add(
            run_all,
            "warehouse",
            "behaviors",
            "categories",
            "topic",
            "forms",
            "requests",
        ),
        EXPORT_DAYS,
    )

    command = add(deliver, "warehouse", "behaviors")
    command.add_argument(
        "--name", required=True, help="name of the delivery, to give again after a stop"
    )
    _add_days_argument(command, EXPORT_DAYS)

    command = add(rebuild, "warehouse")
    command.add_argument(
        "--anchor",
        type=date.fromisoformat,
        required=True,
        help="day to which recency is measured",
    )

    add(rename, "warehouse", "categories")
    _add_days_argument(add(backfill, "warehouse"))

    add(publish, "topic", "forms")
    add(submit, "topic", "user_id", "item_id", "category_id").add_argument(
        "did", nargs="*", choices=BEHAVIORS
    )
    add(replay, "topic")

    command = add(live, "warehouse", "topic")
    command.add_argument(
        "--keep",
        nargs="+",
        choices=LIVE_STEPS,
        default=DEFAULT_LIVE_STEPS,
        help="what to maintain",
    )
    command.add_argument(
        "--monitor",
        action="store_true",
        help="also measure how far the job trails the topic",
    )
    command.add_argument(
        "--job", default="live", help="name under which the read position is kept"
    )
    command.add_argument(
        "--start",
        choices=["earliest", "latest"],
        default="latest",
        help="where a new job begins",
    )
    _add_trigger_arguments(command)

    for job in (drop_resends, track_trending, track_carts):
        _add_trigger_arguments(add(job, "warehouse", "topic"))
    command = add(intake, "warehouse", "behaviors")
    _add_days_argument(command, EXPORT_DAYS)
    _add_trigger_arguments(command)

    command = add(search, "warehouse")
    command.add_argument(
        "--category", default="", help="a description, exactly as listed"
    )
    command.add_argument("--user", default="", help="a user id")
    add(answer, "warehouse", "requests").add_argument(
        "route", choices=["category", "user"]
    )
    _add_trigger_arguments(add(live_answers, "warehouse", "topic", "requests"))

    add(reload, "warehouse").add_argument(
        "cut", type=_epoch_second, help="a full UTC hour, like 2017-12-06T00:00"
    )
    add(redrive, "warehouse")
    _add_days_argument(add(rescore, "warehouse"))
    add(audit, "warehouse", "topic")

    command = add(export, "warehouse", "database")
    command.add_argument(
        "--tables",
        nargs="+",
        default=exports.SERVING_TABLES,
        help="by default the serving tables",
    )
    command.add_argument(
        "--buckets", type=int, help="by default the number of shuffle partitions"
    )

    add(load_facts, "warehouse").add_argument(
        "load", type=int, help="number with which new members are marked"
    )

    command = add(preview)
    command.add_argument(
        "what", help="behavior_csv, category_csv or the name of a table"
    )
    command.add_argument(
        "path", help="the CSV input, or the warehouse that holds the table"
    )
    add(sql, "warehouse", "query")
    add(obsolete, "warehouse")

    command = add(query)
    command.formatter_class = argparse.RawDescriptionHelpFormatter
    command.epilog = "\n".join(
        f"{name}\n    {catalog.get_query_description(name)}" for name in catalog.QUERIES
    )
    command.add_argument(
        "name",
        choices=catalog.QUERIES,
        metavar="name",
        help="one of the queries listed below",
    )
    command.add_argument("data_dir", help="folder of the raw tables")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, then print its result or write it to ``--output``."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("shoptrail").setLevel(logging.INFO)

    result = args.run(build_session(f"shoptrail {args.command}", dict(args.conf)), args)
    if result is None:
        return
    if args.output:
        result.write.parquet(args.output)
        log.info("wrote the result to %s", args.output)
    else:
        result.show(args.rows, truncate=False)
