"""Comparing a few new rows with a much larger stored table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def day_partition_filter(rows: DataFrame) -> Column:
    """A filter that lets a scan skip every ``day`` on which none of the rows fall. The calendar bounds its size."""
    numbers = rows.select(F.unix_date("day")).distinct().dropna().collect()
    listed = ", ".join(f"date_from_unix_date({number})" for (number,) in numbers)
    return F.expr(f"day IN ({listed or 'NULL'})")


def get_existing_rows(
    rows: DataFrame, stored: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """The stored rows whose keys the new rows have too. A small set of new rows travels to the table."""
    return stored.join(rows.select(*keys), list(keys), "left_semi")


def get_new_rows(rows: DataFrame, stored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The rows whose keys the stored table lacks. Keys are unique on both sides.

    An anti join can only broadcast its right side, so it would shuffle the large table. That table is therefore
    reduced to the matches first.
    """
    return rows.join(
        get_existing_rows(rows, stored.select(*keys), keys), list(keys), "left_anti"
    )
