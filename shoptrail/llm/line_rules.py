"""Quality rules: boilerplate removal based on per-host line frequency, and per-document text checks."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from shoptrail.llm.frames import (
    join_attributes,
    apply_text_udf,
    make_temp_column_names,
    text_or_empty,
)
from shoptrail.llm.words import hash_windows, hash_words, is_repeated
from shoptrail.operators.joins import join_lookup
from shoptrail.sources.scratch import materialize

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_WHITESPACE = b" \t\n\x0b\x0c\r"
_SYMBOLS = b"#*$%&|<>"
_REPEAT_WINDOW = 8
_DIGITS_TO_ZERO = bytes.maketrans(b"123456789", b"000000000")


def text_statistics(text: str) -> tuple[int, int, int, int, int]:
    """Compute the ``STATISTICS`` for one text. See ``check_texts`` for their definitions."""
    data = text.encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    repeated = is_repeated(hash_windows(hash_words(words), _REPEAT_WINDOW))
    n_repeat_words = (
        np.count_nonzero(np.convolve(repeated, np.ones(_REPEAT_WINDOW, np.int8)))
        if repeated.any()
        else 0
    )
    n_spaces, n_symbols = (
        len(data) - len(data.translate(None, chars))
        for chars in (_WHITESPACE, _SYMBOLS)
    )
    return (
        len(words),
        len(text) - n_spaces,
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
    )


def check_texts(
    docs: DataFrame, min_words: int = 20, max_repeat_percent: int = 30
) -> DataFrame:
    """Add text statistics and a ``base_failed`` flag for texts that are too short or too repetitive.

    The statistics count words (``n_words``), code points in words (``word_chars``), the characters ``#*$%&|<>``
    (``n_symbols``), non-blank lines that duplicate an earlier line (``n_dup_lines``), and words covered by a
    repeated 8-gram (``n_repeat_words``). An empty text gets all zeros and fails.
    """
    (stats_col,) = make_temp_column_names(docs, "statistics")
    with_stats = docs.withColumn(
        stats_col, apply_text_udf(text_statistics, "array<bigint>", text_or_empty())
    )
    with_stats = with_stats.withColumns(
        {name: F.col(stats_col)[index] for index, name in enumerate(STATISTICS)}
    )
    n_words = F.col("n_words")
    failed = (n_words < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * n_words
    )
    return with_stats.withColumn("base_failed", failed).drop(stats_col)


@dataclass(frozen=True)
class BoilerplateThresholds:
    """Thresholds for detecting boilerplate lines and flagging documents with too little text left after removal.

    A line is boilerplate if it appears in more than ``host_share`` of its host's documents, with that limit clamped
    between ``min_documents`` and ``max_documents``. A document with lines removed is flagged as depleted unless it
    retains at least ``min_words`` words and ``min_share`` of its original words.
    """

    host_share: float = 0.01
    min_documents: int = 4
    max_documents: int = 100_000
    min_words: int = 10
    min_share: float = 0.25


def hash_lines(text: str) -> list[tuple[int, int, int]]:
    """Return the position, hash and word count of each non-blank line, normalizing case, whitespace and digits."""
    lines = (
        line.split()
        for line in text.lower().encode().translate(_DIGITS_TO_ZERO).split(b"\n")
    )
    return [
        (position, xxh3_64_intdigest(b" ".join(words)) - 2**63, len(words))
        for position, words in enumerate(lines)
        if words
    ]


def _find_frequent_lines(
    lines: DataFrame, pages: DataFrame, limits: BoilerplateThresholds
) -> DataFrame:
    """Return each ``host, line`` above its host's limit. Partial aggregation avoids sending a whole host to one task."""
    relative_limit = F.count_distinct("page") * limits.host_share
    limit = F.least(
        F.greatest(relative_limit, F.lit(limits.min_documents)),
        F.lit(limits.max_documents),
    )
    doc_frequencies = lines.groupBy("host", "line").agg(
        F.count_distinct("page").alias("documents")
    )
    candidates = doc_frequencies.filter(
        F.col("documents") > min(limits.min_documents, limits.max_documents)
    )
    with_limits = join_lookup(
        candidates, pages.groupBy("host").agg(limit.alias("limit")), ["host"]
    )
    return with_limits.filter(F.col("documents") > F.col("limit")).select(
        "host", "line"
    )


def remove_frequent_lines(
    docs: DataFrame,
    host_col: str = "source",
    limits: BoilerplateThresholds = BoilerplateThresholds(),
) -> DataFrame:
    """Add ``clean_text`` with the host's frequent lines removed, ``n_removed_lines``, and a ``depleted`` flag.

    A line's frequency is the number of the host's distinct documents that contain it. Identical texts and duplicate
    rows count once, so duplication never turns a text into boilerplate. Blank lines are preserved. A document
    with no lines removed, such as an empty one, is unchanged and not depleted.
    """
    key_columns = {
        "doc_id": F.col("doc_id"),
        "host": F.xxhash64(host_col),
        "page": F.xxhash64(text_or_empty()),
    }
    hashed_lines = apply_text_udf(
        hash_lines,
        "array<struct<position: int, line: bigint, words: int>>",
        text_or_empty(),
    )
    pages = materialize(
        docs.select(
            *(column.alias(name) for name, column in key_columns.items()),
            hashed_lines.alias("lines"),
        )
    )
    lines = pages.withColumn("all_words", _sum_line_words("lines")).select(
        *key_columns, "all_words", F.inline("lines")
    )

    frequent_lines = materialize(_find_frequent_lines(lines, pages, limits))
    removed_lines = (
        join_lookup(lines, frequent_lines, ["host", "line"], "left_semi")
        .groupBy(*key_columns, "all_words")
        .agg(F.collect_set(F.struct("position", "words")).alias("lost"))
    )
    remaining_words = F.col("all_words") - _sum_line_words("lost")
    depleted = remaining_words < F.greatest(
        F.col("all_words") * limits.min_share, F.lit(limits.min_words)
    )
    (positions_col,) = make_temp_column_names(docs, "positions")
    removals = removed_lines.select(
        *key_columns,
        F.col("lost.position").alias(positions_col),
        depleted.alias("depleted"),
    )

    removed_positions = F.col(positions_col)
    output_columns = {
        "clean_text": F.when(
            removed_positions.isNotNull(), _drop_lines(F.col("text"), removed_positions)
        ).otherwise(F.col("text")),
        "n_removed_lines": F.coalesce(F.array_size(removed_positions), F.lit(0)).cast(
            "long"
        ),
        "depleted": F.coalesce("depleted", F.lit(False)),
    }
    return (
        join_attributes(docs, removals, key_columns)
        .withColumns(output_columns)
        .drop(positions_col)
    )


def apply_quality_rules(
    docs: DataFrame,
    host_col: str = "source",
    limits: BoilerplateThresholds = BoilerplateThresholds(),
) -> DataFrame:
    """Apply ``check_texts`` and ``remove_frequent_lines``, and add a ``kept`` flag for documents that pass both."""
    checked = remove_frequent_lines(check_texts(docs), host_col, limits)
    return checked.withColumn("kept", ~(F.col("base_failed") | F.col("depleted")))


def _sum_line_words(lines_col: str) -> Column:
    return F.aggregate(
        lines_col, F.lit(0).cast("long"), lambda acc, line: acc + line["words"]
    )


def _drop_lines(text: Column, positions: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_positions = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), positions
        )
        return F.array_join(
            F.transform(remaining_positions, lambda position: lines[position]), "\n"
        )

    # Mapping over a one-element array splits the text once, instead of once per line.
    return F.transform(F.array(F.split(text, "\n")), join_remaining_lines)[0]
