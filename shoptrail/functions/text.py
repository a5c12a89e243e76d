"""Predicates and formatters for string columns. Strings are never trimmed, case-folded or normalized."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_non_empty(*columns: str) -> Column:
    """Return true if none of the string columns is null or empty, else false. Whitespace counts as non-empty."""
    return reduce(
        and_, (F.col(name).isNotNull() & (F.col(name) != "") for name in columns)
    )


def format_display_number(column: str) -> Column:
    """Format a number for search results, using a dash for zero and an empty string for null."""
    formatted = F.when(F.col(column) == 0, " - ").otherwise(
        F.col(column).cast("string")
    )
    return F.coalesce(formatted, F.lit(""))
