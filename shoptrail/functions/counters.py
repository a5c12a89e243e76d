"""Expressions for the pv, fav, cart and buy counters over behavior rows, streaming records or other counters."""

from __future__ import annotations

from functools import reduce
from operator import add, or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoptrail.domain import BEHAVIORS, FLAGS


def is_type(*behaviors: str) -> Column:
    """Return whether ``behavior_type`` exactly matches one of the given types."""
    return F.col("behavior_type").isin(*behaviors)


def type_counts() -> list[Column]:
    """Return one count aggregate per behavior type. Rows with unknown types are not counted."""
    return [F.count_if(is_type(behavior)).alias(behavior) for behavior in BEHAVIORS]


def any_flag() -> Column:
    """Return whether a streaming record has at least one behavior flag set."""
    return reduce(or_, map(F.col, FLAGS.values()))


def flag_increments() -> list[Column]:
    """Return a streaming record's increment for each counter: 1 if the flag is set, else 0."""
    return [
        F.col(flag).cast("long").alias(behavior) for behavior, flag in FLAGS.items()
    ]


def flag_total() -> Column:
    """Return the number of behavior flags set on a streaming record."""
    return reduce(add, (F.col(flag).cast("long") for flag in FLAGS.values()))


def counter_total() -> Column:
    """Return the row-wise sum of the four counters."""
    return reduce(add, map(F.col, BEHAVIORS))


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(column), F.lit(0))


def sum_columns(*columns: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to its original name."""
    return [total(name).alias(name) for name in columns]
