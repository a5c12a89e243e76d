"""UTC arithmetic on epoch timestamps, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoptrail.domain import DAY, HOUR, DayRange


def _as_long(column: Column | str) -> Column:
    return (F.col(column) if isinstance(column, str) else column).cast("long")


def round_down(column: Column | str, step: int) -> Column:
    """Round down to a multiple of ``step``. Negative values round toward negative infinity."""
    return _as_long(column) - F.pmod(_as_long(column), F.lit(step))


def utc_day(seconds: Column | str = "behavior_timestamp") -> Column:
    """Convert epoch seconds to a UTC date."""
    return F.date_from_unix_date(F.floor(_as_long(seconds) / DAY).cast("int"))


def utc_hour(seconds: Column | str = "behavior_timestamp") -> Column:
    """Extract the UTC hour of day (0 to 23) from epoch seconds."""
    return F.floor(F.pmod(_as_long(seconds), F.lit(DAY)) / HOUR).cast("int")


def format_utc_timestamp(seconds: Column | str = "behavior_timestamp") -> Column:
    """Format epoch seconds as ``yyyy-MM-dd HH:mm:ss`` in UTC."""
    since_epoch = _as_long(seconds).cast("interval second")
    return (F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + since_epoch).cast("string")


def is_within_days(days: DayRange, seconds: str = "behavior_timestamp") -> Column:
    """Return whether an epoch timestamp is within ``days``. Compares the raw column to allow predicate pushdown."""
    return F.col(seconds).between(days.first_second, days.last_second)
