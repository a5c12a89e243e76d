"""Domain definitions shared by all jobs: behavior types, column groups and the valid date range."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import date, timedelta

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000

# An inactivity gap longer than this ends a session.
SESSION_GAP = 30 * MINUTE

# Page view, favorite, add to cart and purchase. Each is both a behavior type and a counter column name.
BEHAVIORS = ("pv", "fav", "cart", "buy")
# A streaming message has one boolean flag per behavior type.
FLAGS = {behavior: f"{behavior}_val" for behavior in BEHAVIORS}

ID_COLUMNS = ("user_id", "item_id", "category_id")
BEHAVIOR_COLUMNS = (*ID_COLUMNS, "behavior_type", "behavior_timestamp")
SCORE_COLUMNS = ("r", "r_rank", "r_score", "f", "f_rank", "f_score", "score")
MESSAGE_KEY = ("msg_partition", "msg_offset")


def day_start_epoch(day: date) -> int:
    """Return the start of a UTC day in epoch seconds."""
    return (day - date(1970, 1, 1)).days * DAY


@dataclass(frozen=True)
class DayRange:
    """An inclusive range of UTC days."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise ValueError(
                f"the day range ends on {self.last}, before its start on {self.first}"
            )

    def __iter__(self) -> Iterator[date]:
        return map(
            date.fromordinal, range(self.first.toordinal(), self.last.toordinal() + 1)
        )

    @property
    def day_after(self) -> date:
        return self.last + timedelta(days=1)

    @property
    def first_second(self) -> int:
        return day_start_epoch(self.first)

    @property
    def last_second(self) -> int:
        return day_start_epoch(self.day_after) - 1


# Date range covered by the behavior export. Timestamps outside it come from incorrect clocks.
EXPORT_DAYS = DayRange(date(2017, 11, 25), date(2017, 12, 3))
