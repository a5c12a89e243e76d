"""The live behavior topic, backed by Kafka or by a Parquet directory when no broker is available.

Both backends return rows with ``MESSAGE_SCHEMA``, so every job runs on either.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Literal, NamedTuple, Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.sources.folders import make_folder, path_exists
from shoptrail.sources.tables import Table

MESSAGE_SCHEMA = (
    "msg_partition int, msg_offset bigint, msg_time timestamp, msg_value string"
)

Start = Literal["earliest", "latest"]


class ConsumerPosition(NamedTuple):
    """A consumer's checkpoint path, current micro-batch ID and highest consumed offset per partition."""

    checkpoint: str
    batch: int
    offsets: Mapping[int, int]


class Topic(Protocol):
    """Interface for reading from and publishing to a topic."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all retained messages from the earliest offset."""

    def backlog(self, spark: SparkSession, position: ConsumerPosition) -> DataFrame:
        """Read the unconsumed messages of all partitions without scanning the topic's history."""

    def stream(self, spark: SparkSession, start: Start, checkpoint: str) -> DataFrame:
        """Read the topic as a stream. ``start`` applies only the first time a checkpoint is used."""

    def publish(self, messages: DataFrame) -> None:
        """Publish rows with the columns ``request_id``, ``requested_at`` and ``msg_value``."""

    def published(self, spark: SparkSession) -> DataFrame:
        """Return the ``request_id`` and ``msg_value`` of every retained message sent by ``publish``."""


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. The session needs Spark's ``spark-sql-kafka-0-10`` package."""

    brokers: str
    name: str
    messages_per_batch: int = 50_000_000
    messages_per_task: int = 500_000

    def source_options(self, start: Start) -> dict[str, str]:
        """Return the Kafka source options. Large partitions are split across several tasks."""
        return {
            "kafka.bootstrap.servers": self.brokers,
            "subscribe": self.name,
            "startingOffsets": start,
            "maxRecordsPerPartition": str(self.messages_per_task),
        }

    def backlog_options(
        self, spark: SparkSession, position: ConsumerPosition
    ) -> dict[str, str]:
        """Return source options that start reading at a micro-batch's end offsets.

        The checkpoint records an end offset for every partition, including those that have delivered no messages yet.
        """
        end_offsets = (
            spark.read.text(f"{position.checkpoint}/offsets/{position.batch}")
            .tail(1)[0]
            .value
        )
        partitions = sorted(map(int, json.loads(end_offsets)[self.name]))
        options = self.source_options("earliest") | {
            "assign": json.dumps({self.name: partitions})
        }
        del options["subscribe"]
        return options | {"startingOffsets": end_offsets}

    @staticmethod
    def as_messages(records: DataFrame) -> DataFrame:
        """Convert Kafka records to ``MESSAGE_SCHEMA``."""
        return records.select(
            F.col("partition").alias("msg_partition"),
            F.col("offset").alias("msg_offset"),
            F.col("timestamp").alias("msg_time"),
            F.col("value").cast("string").alias("msg_value"),
        )

    def read(self, spark: SparkSession) -> DataFrame:
        return self.as_messages(
            spark.read.format("kafka").options(**self.source_options("earliest")).load()
        )

    def backlog(self, spark: SparkSession, position: ConsumerPosition) -> DataFrame:
        return self.as_messages(
            spark.read.format("kafka")
            .options(**self.backlog_options(spark, position))
            .load()
        )

    def stream(self, spark: SparkSession, start: Start, checkpoint: str) -> DataFrame:
        reader = spark.readStream.format("kafka").options(**self.source_options(start))
        return self.as_messages(
            reader.option("maxOffsetsPerTrigger", self.messages_per_batch).load()
        )

    def publish(self, messages: DataFrame) -> None:
        records = messages.select(
            F.col("request_id").cast("string").alias("key"),
            F.col("msg_value").alias("value"),
        )
        writer = records.write.format("kafka").option(
            "kafka.bootstrap.servers", self.brokers
        )
        writer.option("topic", self.name).save()

    def published(self, spark: SparkSession) -> DataFrame:
        records = (
            spark.read.format("kafka").options(**self.source_options("earliest")).load()
        )
        decoded_df = records.select(
            F.col("key").cast("string").try_cast("long"), F.col("value").cast("string")
        )
        return decoded_df.toDF("request_id", "msg_value").dropna(subset="request_id")


def _is_after_offsets(offsets: Mapping[int, int]) -> Column:
    """Build a filter for messages after their partition's offset. Partitions with no offset match in full."""
    if not offsets:
        return F.lit(True)
    partition = F.col("msg_partition")
    offset = F.col("msg_offset")
    last_offset = F.map_from_arrays(
        F.lit(list(offsets)), F.lit(list(offsets.values()))
    )[partition]
    # The comparison with the minimum offset is redundant, but lets predicate pushdown skip old files.
    return ~partition.isin(list(offsets)) | (
        (offset > min(offsets.values())) & (offset > last_offset)
    )


def _skipped_files(spark: SparkSession, checkpoint: str) -> Table:
    return Table(spark, f"{checkpoint}/skipped", "file_path string")


def _without_skipped_files(messages: DataFrame, checkpoint: str) -> DataFrame:
    skipped = _skipped_files(messages.sparkSession, checkpoint)
    if not skipped.exists():
        return messages
    return (
        messages.select("*", "_metadata.file_path")
        .join(skipped.read(), "file_path", "left_anti")
        .drop("file_path")
    )


@dataclass(frozen=True)
class FolderTopic:
    """A Parquet-backed topic. Micro-batches are limited by ``files_per_batch`` if set, else ``bytes_per_batch``."""

    path: str
    files_per_batch: int | None = None
    bytes_per_batch: int = 16 << 30
    partitions: int = 4

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(MESSAGE_SCHEMA).parquet(self.path)

    def backlog(self, spark: SparkSession, position: ConsumerPosition) -> DataFrame:
        return _without_skipped_files(self.read(spark), position.checkpoint).filter(
            _is_after_offsets(position.offsets)
        )

    def stream(self, spark: SparkSession, start: Start, checkpoint: str) -> DataFrame:
        """Stream the topic. ``latest`` skips only files present at the first start, so no later message is lost."""
        skipped = _skipped_files(spark, checkpoint)
        if start == "latest" and not (
            skipped.exists() or path_exists(spark, f"{checkpoint}/metadata")
        ):
            skipped.replace(
                self._scan(spark, MESSAGE_SCHEMA)
                .select("_metadata.file_path")
                .distinct()
            )
        messages = stream_parquet(
            spark, self.path, MESSAGE_SCHEMA, self.files_per_batch, self.bytes_per_batch
        )
        return _without_skipped_files(messages, checkpoint)

    def publish(self, messages: DataFrame) -> None:
        """Publish messages with offsets that increase across calls.

        Offsets are not consecutive, which avoids numbering a whole partition in a single task.
        """
        spark = messages.sparkSession
        max_offset = (
            self.read(spark).agg(F.max("msg_offset")).first()[0]
            if path_exists(spark, self.path)
            else None
        )
        self.append(
            messages.select(
                F.pmod(F.hash("request_id"), F.lit(self.partitions)).alias(
                    "msg_partition"
                ),
                (F.monotonically_increasing_id() + (max_offset or 0) + 1).alias(
                    "msg_offset"
                ),
                F.col("requested_at").alias("msg_time"),
                "msg_value",
                "request_id",
            )
        )

    def published(self, spark: SparkSession) -> DataFrame:
        return self._scan(spark, "request_id bigint, msg_value string").dropna(
            subset="request_id"
        )

    def append(self, messages: DataFrame) -> None:
        """Append messages that already have a partition and an offset, such as those from another topic."""
        messages.write.mode("append").parquet(self.path)

    def _scan(self, spark: SparkSession, schema: str) -> DataFrame:
        """Read the topic, creating its directory first if it does not exist."""
        if not path_exists(spark, self.path):
            make_folder(spark, self.path)
        return spark.read.schema(schema).parquet(self.path)


def open_topic(location: str) -> Topic:
    """Return a ``KafkaTopic`` for ``kafka://host:port,host:port/name``, or a ``FolderTopic`` for any other path."""
    if not location.startswith("kafka://"):
        return FolderTopic(location)
    brokers, _, name = location.removeprefix("kafka://").partition("/")
    if not brokers or not name:
        raise ValueError(f"expected kafka://brokers/topic, not {location}")
    return KafkaTopic(brokers, name)


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: str,
    files_per_batch: int | None = None,
    bytes_per_batch: int = 16 << 30,
) -> DataFrame:
    """Stream a Parquet directory or single file in micro-batches of bounded size."""
    rate_limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": bytes_per_batch}
    )
    # The file source accepts a single file only as a glob, and appending empty braces turns any path into one.
    glob_pattern = path.rstrip("/") + "{}"
    return (
        spark.readStream.schema(schema)
        .options(maxFileAge="36500d", **rate_limit)
        .parquet(glob_pattern)
    )
