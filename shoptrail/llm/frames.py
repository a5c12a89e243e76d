"""DataFrame utilities shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from shoptrail.sources.scratch import materialize

# With a few numeric columns per row, a broadcast hash table of this many rows stays under 100 MB.
BROADCAST_ROWS = 500_000
BATCH_BYTES = 1 << 20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_SLICES_PER_PARTITION = 8


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def word_count(text: Column) -> Column:
    """Count the whitespace-delimited words in ``text``."""
    return F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def uniform(seed: int, *columns: Column | str) -> Column:
    """Return a hash-based pseudorandom value strictly between 0 and 1, deterministic across task retries."""
    return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 12) + 0.5) / 2.0**52


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the session's Arrow batch size to ``BATCH_BYTES``, unless a limit is already configured.

    By default a text batch takes tens of megabytes, and an executor holds several off-heap copies per core. The
    setting is read at execution time, so it must remain set. It never splits a text value or affects results.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, str(BATCH_BYTES))


def apply_text_udf(
    func: Callable[[str], Any], return_type: str, text: Column
) -> Column:
    """Apply ``func`` to each text value in small Arrow batches. Invalid UTF-8 is first replaced with U+FFFD."""
    limit_arrow_batch_size(SparkSession.active())
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(texts: pa.Array) -> pa.Array:
        return pa.array([func(value.as_py()) for value in texts], arrow_type)

    return F.arrow_udf(apply, spark_type)(F.make_valid_utf8(text))


def make_temp_column_names(rows: DataFrame, *names: str) -> list[str]:
    """Return temporary column names that do not collide with any column in ``rows``."""
    prefix = "_"
    while any(column.startswith(prefix) for column in rows.columns):
        prefix += "_"
    return [prefix + name for name in names]


def nest_extra_columns(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``text`` and ``source``, nesting all columns but ``text`` in ``others`` to prevent overwrites."""
    nested_cols = [
        F.col("`" + name.replace("`", "``") + "`")
        for name in docs.columns
        if name != "text"
    ]
    return docs.select(
        "doc_id", "text", "source", F.struct(*nested_cols).alias("others")
    )


def restore_columns(
    docs: DataFrame,
    columns: Sequence[str],
    overrides: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Restore the original ``columns`` after ``nest_extra_columns``, applying any ``overrides``."""
    column_exprs = {"text": F.col("text"), **(overrides or {})}
    return docs.select(
        *(column_exprs.get(name, F.col("others")[name]).alias(name) for name in columns)
    )


def join_attributes(
    rows: DataFrame,
    attributes: DataFrame,
    join_keys: Mapping[str, Column],
    how: str = "left",
    broadcast: bool = False,
) -> DataFrame:
    """Enrich ``rows`` with ``attributes``, which must have one row per key, or filter them with a semi or anti join.

    ``join_keys`` maps each key column in ``attributes`` to an expression over ``rows``. The join is null-safe.
    """
    struct_col, *temp_keys = make_temp_column_names(rows, "facts", *join_keys)
    right_df = attributes.select(F.struct(*attributes.columns).alias(struct_col))
    conditions = [
        F.col(temp_key).eqNullSafe(F.col(struct_col)[name])
        for temp_key, name in zip(temp_keys, join_keys, strict=True)
    ]
    left_df = rows.withColumns(dict(zip(temp_keys, join_keys.values(), strict=True)))
    joined_df = left_df.join(
        F.broadcast(right_df) if broadcast else right_df, conditions, how
    )
    attribute_cols = (
        [name for name in attributes.columns if name not in join_keys]
        if struct_col in joined_df.columns
        else []
    )
    return joined_df.withColumns(
        {name: F.col(struct_col)[name] for name in attribute_cols}
    ).drop(struct_col, *temp_keys)


def join_attributes_by_size(
    rows: DataFrame,
    attributes: DataFrame,
    join_keys: Mapping[str, Column],
    how: str = "inner",
) -> DataFrame:
    """Run ``join_attributes`` for a few numeric attributes, broadcasting small tables to avoid shuffling the text.

    ``attributes`` is materialized and counted, then broadcast if it has at most ``BROADCAST_ROWS`` rows, else shuffled.
    """
    attributes = materialize(attributes)
    return join_attributes(
        rows, attributes, join_keys, how, broadcast=attributes.count() <= BROADCAST_ROWS
    )


def with_running_total(
    rows: DataFrame,
    group_key: Column,
    sort_key: Column,
    tiebreakers: Sequence[Column | str],
    amount: Column,
    name: str,
) -> DataFrame:
    """Add struct ``name`` with the group's running sum ``before`` each row, ordered by ``sort_key``, and its ``total``.

    ``sort_key`` must be well distributed between 0 and 1. That range is split into slices that are sorted in parallel
    and offset by the sums of the preceding slices, so no single task processes an entire group.
    """
    num_slices = _SLICES_PER_PARTITION * int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    group_col, slice_col, offset_col, total_col = make_temp_column_names(
        rows, "group", "slice", "carried", "total"
    )
    # Wrap the group key in a struct, which is never null, so that null groups still match in the join.
    sliced_df = rows.withColumns(
        {
            group_col: F.struct(group_key.alias("value")),
            slice_col: F.floor(sort_key * num_slices),
        }
    )
    slice_window = Window.partitionBy(group_col).orderBy(slice_col)
    row_window = (
        Window.partitionBy(group_col, slice_col)
        .orderBy(sort_key, *tiebreakers)
        .rowsBetween(Window.unboundedPreceding, 0)
    )

    slice_sums = sliced_df.groupBy(group_col, slice_col).agg(
        F.sum(amount).alias("amount")
    )
    offsets = slice_sums.select(
        group_col,
        slice_col,
        (F.sum("amount").over(slice_window) - F.col("amount")).alias(offset_col),
        F.sum("amount").over(Window.partitionBy(group_col)).alias(total_col),
    )
    preceding_sum = F.col(offset_col) + F.sum(amount).over(row_window) - amount
    totals = F.struct(preceding_sum.alias("before"), F.col(total_col).alias("total"))
    return (
        sliced_df.join(offsets, [group_col, slice_col])
        .withColumn(name, totals)
        .drop(group_col, slice_col, offset_col, total_col)
    )
