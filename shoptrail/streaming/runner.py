"""Helpers for running streaming queries that write micro-batches to warehouse tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import nullcontext
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shoptrail.analytics.messages import decode, resolve_categories
from shoptrail.session import cached, run_concurrently, settled, state_on_disk
from shoptrail.sources.tables import Table
from shoptrail.sources.topics import Start, Topic
from shoptrail.sources.warehouse import Warehouse

DEFAULT_INTERVAL = 2.0


@dataclass(frozen=True)
class MicroBatch:
    """The rows of one micro-batch and their target warehouse."""

    warehouse: Warehouse
    job: str
    number: int
    rows: DataFrame

    @property
    def label(self) -> str:
        """The idempotency key for this batch's appends, stable across replays."""
        return f"{self.job}_{self.number}"

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append rows to a table idempotently and return them. A table is owned by the first job that writes to it."""
        if (latest_batch := last_batch(table)) and latest_batch[0] != self.job:
            raise ValueError(
                f"job {latest_batch[0]!r} keeps {table.path}; {self.job!r} would count its messages again"
            )
        return table.append(df, self.label)


def last_batch(table: Table) -> tuple[str, int] | None:
    """Return the job name and batch ID of the table's last append, or None if it did not come from a stream."""
    job, _, batch_id = table.label().rpartition("_")
    return (job, int(batch_id)) if job and batch_id.isdigit() else None


Step = Callable[[MicroBatch], None]


def parallel_steps(*steps: Step) -> Step:
    """Combine steps into one that runs them concurrently. No two steps may write to the same table."""

    def run(batch: MicroBatch) -> None:
        with cached(batch.rows):
            # Materialize the cache first, or each step would read and decode the messages on different executors.
            batch.rows.count()
            run_concurrently(
                batch.warehouse.spark, *(partial(step, batch) for step in steps)
            )

    return run if len(steps) > 1 else steps[0]


def on_resolved_messages(steps: Sequence[Step]) -> Step:
    """Return a step that resolves the categories of decoded messages, then runs ``steps`` on the result in order.

    The category mapping is read once per batch, so updates need no restart and all steps see the same snapshot.
    """

    def run(batch: MicroBatch) -> None:
        resolved = replace(
            batch,
            rows=resolve_categories(
                batch.rows, batch.warehouse.category_id_desc.read()
            ),
        )
        with cached(resolved.rows) if len(steps) > 1 else nullcontext():
            for step in steps:
                step(resolved)

    return run


def start_stream(
    stream: DataFrame,
    warehouse: Warehouse,
    job: str,
    step: Step,
    interval: float | None = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Start a streaming query that runs ``step`` on a micro-batch every ``interval`` seconds.

    With ``interval=None`` the query processes all available data and stops. It resumes from the checkpoint
    for its job name. For streaming aggregations, each batch contains only the updated rows.
    """

    def process_batch(df: DataFrame, batch_id: int) -> None:
        step(MicroBatch(warehouse, job, batch_id, df))

    trigger = (
        {"availableNow": True}
        if interval is None
        else {"processingTime": f"{interval * 1000:.0f} milliseconds"}
    )
    writer = stream.writeStream.option(
        "checkpointLocation", warehouse.checkpoint(job)
    ).foreachBatch(process_batch)
    with state_on_disk(stream.sparkSession):
        return writer.outputMode("update").trigger(**trigger).start()


def updating_state(step: Step) -> Step:
    """Wrap a step of a stateful stream so the state is updated even if a replayed batch has nothing to append."""

    def run(batch: MicroBatch) -> None:
        with settled(batch.rows):
            step(batch)

    return run


def read_topic_stream(
    warehouse: Warehouse, topic: Topic, job: str, start: Start = "earliest"
) -> DataFrame:
    """Read a topic as a streaming DataFrame for the given job."""
    return topic.stream(warehouse.spark, start, warehouse.checkpoint(job))


def start_live_job(
    warehouse: Warehouse,
    topic: Topic,
    steps: Sequence[Step],
    job: str = "live",
    start: Start = "earliest",
    interval: float | None = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Consume a topic, decoding each message once for all steps. ``start`` applies only to the first run."""
    records = decode(read_topic_stream(warehouse, topic, job, start))
    return start_stream(records, warehouse, job, on_resolved_messages(steps), interval)


def catch_up(
    warehouse: Warehouse, topic: Topic, steps: Sequence[Step], job: str = "live"
) -> None:
    """Run the live job until it has consumed all messages currently in the topic."""
    start_live_job(warehouse, topic, steps, job, interval=None).awaitTermination()
