"""Read and write headerless behavior and category CSV files.

Files are read as text and each line is parsed against the declared fields. This lets batch reads, file streams
and tables of numbered lines share one parser, and a malformed line never affects the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.domain import BEHAVIOR_COLUMNS, ID_COLUMNS
from shoptrail.functions.parsing import with_computed_once, with_csv_fields
from shoptrail.functions.text import all_non_empty

BEHAVIOR_FIELDS = (*ID_COLUMNS, "behavior_type", "timestamp_text")
CATEGORY_FIELDS = ("code", "name")

_LINE_SCHEMA = "line_text string"
_LINE_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": True}
_INTEGER_PATTERN = r"\A-?[0-9]+\z"


def parse_behavior_lines(lines: DataFrame) -> DataFrame:
    """Parse ``line_text`` and add the five behavior columns.

    ``behavior_timestamp`` is null unless the field is a plain 32-bit integer; ``timestamp_text`` preserves
    the raw value.
    """
    timestamp_text = F.col("timestamp_text")
    parsed_df = with_csv_fields(lines, "line_text", BEHAVIOR_FIELDS)
    return with_computed_once(
        parsed_df,
        "behavior_timestamp",
        F.when(timestamp_text.rlike(_INTEGER_PATTERN), timestamp_text.try_cast("int")),
    )


def parse_category_lines(lines: DataFrame) -> DataFrame:
    """Parse ``line_text`` and add the ``code`` and ``name`` columns. Blank lines are skipped."""
    return with_csv_fields(
        lines.filter(all_non_empty("line_text")), "line_text", CATEGORY_FIELDS
    )


def _strip_line_endings(lines: DataFrame) -> DataFrame:
    """Strip the trailing carriage return of a CRLF line ending. Other carriage returns are preserved as data."""
    line = F.col("line_text")
    return lines.withColumn(
        "line_text",
        F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line),
    )


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    return _strip_line_endings(
        spark.read.schema(_LINE_SCHEMA).text(path, **_LINE_OPTIONS)
    )


def read_behavior_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the files under ``path`` as one raw behavior row per line."""
    return parse_behavior_lines(_read_lines(spark, path)).select(*BEHAVIOR_COLUMNS)


def read_category_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the files under ``path`` as one ``code, name`` row per non-blank line.

    ``line_no`` is a sort key that orders rows by file path, then by position within the file.
    """
    position = F.struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id(),
    )
    lines = _read_lines(spark, path).select("line_text", position.alias("line_no"))
    return parse_category_lines(lines).select(*CATEGORY_FIELDS, "line_no")


def stream_behavior_csv(
    spark: SparkSession, path: str, files_per_batch: int
) -> DataFrame:
    """Stream raw behavior rows from files as they arrive under ``path``."""
    reader = spark.readStream.schema(_LINE_SCHEMA).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # By default Spark silently ignores files more than a week older than the newest one.
    lines = reader.option("maxFileAge", "36500d").text(path, **_LINE_OPTIONS)
    return parse_behavior_lines(_strip_line_endings(lines)).select(*BEHAVIOR_COLUMNS)


def write_line_files(lines: DataFrame, path: str) -> str:
    """Write raw lines unchanged as text files in a new directory, and return its path.

    Each ``file_name`` becomes a partition written by many tasks, because one file can hold most of the input.
    The partition value is a hash, since the source file name may be invalid on the target file system.

    Every line round-trips exactly. A trailing carriage return is doubled, and a line that starts with a
    byte order mark is preceded by a blank line, so that it is never the first line of a file.
    """
    line = F.col("line_text")
    prefix = F.when(line.startswith("\ufeff"), "\n")
    suffix = F.when(line.endswith("\r"), "\r")
    escaped_line = F.concat_ws("", prefix, line, suffix)
    if "file_name" in lines.columns:
        lines.select(
            escaped_line, F.xxhash64("file_name").alias("file")
        ).write.partitionBy("file").text(path)
    else:
        lines.select(escaped_line).write.text(path)
    return path
