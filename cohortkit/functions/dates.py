"""Day handling: strict parsing of day strings, windows and Sunday-to-Saturday weeks."""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_PATTERN = re.compile(r"^\d{4}-\d{2}-\d{2}$")
DAY_REGEX = "^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def as_day(value: str | _dt.date) -> _dt.date:
    """A date from a ``datetime.date`` or a strict ``yyyy-MM-dd`` string."""
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    if not isinstance(value, str) or not DAY_PATTERN.match(value):
        raise ValueError(f"expected a yyyy-MM-dd day, got {value!r}")
    return _dt.date.fromisoformat(value)


def check_window(start: str | _dt.date, end: str | _dt.date) -> tuple[_dt.date, _dt.date]:
    """Both ends of a closed day window, refusing a reversed one."""
    first, last = as_day(start), as_day(end)
    if first > last:
        raise ValueError(f"reversed window: {first} is after {last}")
    return first, last


def days_between(start: _dt.date, end: _dt.date) -> list[_dt.date]:
    """Every day of a closed window, in order."""
    return [start + _dt.timedelta(days=i) for i in range((end - start).days + 1)]


def week_end(day: Column) -> Column:
    """The Saturday that closes the Sunday-to-Saturday week of a date column."""
    # dayofweek: 1 = Sunday ... 7 = Saturday.
    return F.date_add(day, 7 - F.dayofweek(day))


def saturday_on_or_after(day: _dt.date) -> _dt.date:
    """The Saturday that closes the week holding ``day``."""
    # weekday(): Monday = 0 ... Saturday = 5, Sunday = 6.
    return day + _dt.timedelta(days=(5 - day.weekday()) % 7)


def strict_day(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` string column; NULL when the text is not exactly that."""
    return F.when(text.rlike(DAY_REGEX), F.try_to_date(text, "yyyy-MM-dd"))


def day_text(day: Column) -> Column:
    """A date column rendered as ``yyyy-MM-dd``."""
    return F.date_format(day, "yyyy-MM-dd")
