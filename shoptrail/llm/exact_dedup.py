"""Exact deduplication of a growing Parquet directory, as a stateful stream using only DataFrame functions.

For each digest, Spark's RocksDB state store tracks the first-seen row (the ``holder``) by its ``doc_id`` and a
locator made up of its file and row index. There is no watermark, so state never expires, and no text is stored
in the state. Any other row with the same digest is a candidate duplicate. Both texts are then fetched by
locator and compared byte by byte, so a hash collision never merges different texts.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoptrail.llm.frames import (
    join_attributes,
    join_attributes_by_size,
    make_temp_column_names,
    text_or_empty,
)
from shoptrail.session import settled, state_on_disk
from shoptrail.sources.scratch import materialize, scratch_path
from shoptrail.sources.tables import Table
from shoptrail.sources.topics import stream_parquet

_SCHEMA = "doc_id bigint, text string"
# ``variant`` contains the full text if it differs from the first-seen row's (a hash collision), and is otherwise null.
_LEDGER_SCHEMA = (
    "doc_id bigint, file bigint, row bigint, digest string, "
    "holder_id bigint, holder_file bigint, holder_row bigint, variant binary"
)
_DUPLICATE_GROUP_KEY = ("holder_file", "holder_row", "variant")
_MATCHES_PER_SALT_BUCKET = 32


def sha256(text: Column) -> Column:
    """Return the SHA-256 hash as lowercase hex. This is the default digest."""
    return F.sha2(text, 256)


def _row_locator_columns(scan_df: DataFrame) -> dict[str, Column]:
    """Return the columns that locate a scanned row: its file path hash and its row index in that file."""
    metadata = scan_df.metadataColumn("_metadata")
    return {"file": F.xxhash64(metadata["file_path"]), "row": metadata["row_index"]}


@dataclass(frozen=True)
class DedupStream:
    """Deduplicates the documents that land in ``source``, with its checkpoint and ledger in ``folder``.

    Texts are compared byte by byte, with null treated as empty. Rows are identified by locator, so exactly one
    copy of identical rows is kept and ids may be null. Source files must not be modified or moved after landing.
    Results are independent of micro-batch boundaries and restarts.
    """

    spark: SparkSession
    source: str
    folder: str
    digest: Callable[[Column], Column] = sha256
    files_per_batch: int | None = None
    bytes_per_batch: int = 1 << 40

    def start(self, interval: str | None = "1 minute") -> StreamingQuery:
        """Start or resume the stream. With ``interval=None``, process the available files and stop."""
        docs = stream_parquet(
            self.spark, self.source, _SCHEMA, self.files_per_batch, self.bytes_per_batch
        )
        occurrence = F.struct(
            F.current_timestamp().alias("seen"),
            F.col("_metadata.file_path").alias("path"),
            F.col("_metadata.row_index").alias("row"),
            "doc_id",
        )
        incoming = docs.select(
            self.digest(text_or_empty()).cast("string").alias("digest"),
            occurrence.alias("place"),
        )
        # The struct sorts by batch timestamp first, so a digest's first-seen row never changes in later batches.
        first_seen = incoming.groupBy("digest").agg(
            F.min("place").alias("place"), F.count("*").alias("copies")
        )
        writer = (
            incoming.unionByName(first_seen, allowMissingColumns=True)
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self._record)
            .trigger(
                **({"processingTime": interval} if interval else {"availableNow": True})
            )
        )
        with state_on_disk(self.spark, keep_open=bool(interval)):
            return writer.start()

    def catch_up(self) -> DedupStream:
        """Run the stream until all available files have been processed."""
        self.start(interval=None).awaitTermination()
        return self

    def decisions(self) -> DataFrame:
        """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``digest`` and the locator for each processed row.

        Each duplicate group keeps the row with the largest id; null ids sort lowest. ``holder_id`` identifies the
        group's first-seen row and, unlike ``keep_id``, does not change as more duplicates arrive.
        """
        ledger = self._ledger.read()
        row_key = F.struct("doc_id", "file", "row")
        groups = ledger.groupBy(*_DUPLICATE_GROUP_KEY).agg(
            F.max(row_key).alias("keeper"), F.count("*").alias("group_size")
        )
        return join_attributes(
            ledger, groups, {name: F.col(name) for name in _DUPLICATE_GROUP_KEY}
        ).select(
            "doc_id",
            F.col("keeper.doc_id").alias("keep_id"),
            "group_size",
            (row_key == F.col("keeper")).alias("kept"),
            "digest",
            "holder_id",
            "file",
            "row",
        )

    def kept_documents(self) -> DataFrame:
        """Return the deduplicated documents from the files processed so far, with all their columns."""
        docs = self.spark.read.parquet(self.source)
        decisions = self.decisions()
        file_col, row_col = make_temp_column_names(docs, "file", "row")
        indexed_docs = docs.withColumns(
            dict(
                zip(
                    (file_col, row_col),
                    _row_locator_columns(docs).values(),
                    strict=True,
                )
            )
        )
        processed_files = self._ledger.read().select("file").distinct()
        processed_docs = join_attributes_by_size(
            indexed_docs, processed_files, {"file": F.col(file_col)}, "left_semi"
        )
        duplicates = decisions.filter(~F.col("kept")).select("file", "row")
        return join_attributes_by_size(
            processed_docs,
            duplicates,
            {"file": F.col(file_col), "row": F.col(row_col)},
            "left_anti",
        ).drop(file_col, row_col)

    @property
    def _ledger(self) -> Table:
        return Table(self.spark, f"{self.folder}/ledger", _LEDGER_SCHEMA)

    def _record(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append a micro-batch to the ledger. ``batch_df`` contains the incoming rows plus one state row per digest."""
        with settled(batch_df):
            first_seen = batch_df.filter(F.col("copies").isNotNull()).withColumnRenamed(
                "place", "holder"
            )
            incoming = batch_df.filter(F.col("copies").isNull()).drop("copies")
            joined_df = join_attributes(
                incoming, first_seen, {"digest": F.col("digest")}
            ).select(
                "place.doc_id",
                F.xxhash64("place.path").alias("file"),
                "place.row",
                "digest",
                F.col("holder.doc_id").alias("holder_id"),
                F.xxhash64("holder.path").alias("holder_file"),
                F.col("holder.row").alias("holder_row"),
                "copies",
            )
            entries = materialize(joined_df)
            if first_seen_docs := _scan_files(
                first_seen.filter(F.col("copies") > 1).select("holder.path")
            ):
                collisions = _find_hash_collisions(
                    entries, _scan_files(incoming.select("place.path")), first_seen_docs
                )
                entries = join_attributes(
                    entries, collisions, {"file": F.col("file"), "row": F.col("row")}
                )
            self._ledger.append(entries, f"batch_{batch_id}")


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate by text with a one-off stream. Input that is not a plain Parquet scan is staged first."""
    spark = docs.sparkSession
    scratch_dir = scratch_path(spark, "dedup")
    if not (source := _find_source_path(docs)):
        docs.write.parquet(source := f"{scratch_dir}/landed")
    return DedupStream(spark, source, scratch_dir).catch_up().kept_documents()


def _find_source_path(docs: DataFrame) -> str | None:
    """Return the source directory or file if ``docs`` is an untransformed Parquet scan, otherwise None."""
    directory, _, filename = _escape_glob(
        unquote("".join(docs.inputFiles()[:1]))
    ).rpartition("/")
    if not filename.endswith(".parquet"):
        return None
    table_path = (
        directory if filename.startswith("part-") else f"{directory}/{filename}"
    )
    reader = docs.sparkSession.read
    # sameSemantics requires identical path strings, and local paths are usually given without a scheme.
    candidate_paths = (table_path.removeprefix("file://"), table_path)
    return next(
        (path for path in candidate_paths if docs.sameSemantics(reader.parquet(path))),
        None,
    )


def _escape_glob(path: str) -> str:
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def _scan_files(paths_df: DataFrame) -> DataFrame | None:
    """Read the given files, if any. Collects one path per file to the driver, like the stream's own file listing."""
    escaped_paths = [
        _escape_glob(unquote(path)) for (path,) in paths_df.distinct().collect()
    ]
    return (
        paths_df.sparkSession.read.schema(_SCHEMA).parquet(*escaped_paths)
        if escaped_paths
        else None
    )


def _find_hash_collisions(
    entries: DataFrame, incoming_docs: DataFrame, first_seen_docs: DataFrame
) -> DataFrame:
    """Return the locator and text (as ``variant``) of each candidate whose bytes differ from the first-seen row's.

    The join is salted to avoid skew: candidates are spread over buckets and the first-seen text is replicated to each.
    """
    max_salt_buckets = int(
        entries.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_salt_buckets = F.least(
        F.ceil(F.col("copies") / _MATCHES_PER_SALT_BUCKET), F.lit(max_salt_buckets)
    )
    is_candidate = (F.col("file") != F.col("holder_file")) | (
        F.col("row") != F.col("holder_row")
    )
    join_keys = ["holder_file", "holder_row", "lane"]
    candidates = entries.filter(is_candidate).withColumn(
        "lane", F.pmod(F.xxhash64("file", "row"), num_salt_buckets)
    )
    first_seen = (
        candidates.select(*join_keys)
        .distinct()
        .withColumns({"file": F.col("holder_file"), "row": F.col("holder_row")})
    )

    def fetch_text(docs: DataFrame, locators: DataFrame, output_col: str) -> DataFrame:
        indexed_docs = docs.withColumns(_row_locator_columns(docs))
        locator_keys = {"file": F.col("file"), "row": F.col("row")}
        matched_docs = join_attributes_by_size(
            indexed_docs, locators.select(*locator_keys, *join_keys), locator_keys
        )
        return matched_docs.select(
            *locator_keys, *join_keys, text_or_empty().cast("binary").alias(output_col)
        )

    text_pairs = fetch_text(incoming_docs, candidates, "variant").join(
        fetch_text(first_seen_docs, first_seen, "held").drop("file", "row"), join_keys
    )
    return text_pairs.filter(F.col("variant") != F.col("held")).select(
        "file", "row", "variant"
    )
