"""Row filters on source and day.

All three compare bare columns with typed literals, so on a partitioned
table they become partition filters (whole directories skipped) and on a
flat table pushed Parquet filters (row groups skipped by statistics). A
source name is always a literal value, never spliced into SQL text, so a
quote in it cannot break or widen the filter.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortkit.functions.dates import as_day, check_window


def is_timestamp(df: DataFrame, column: str) -> bool:
    """Whether a column holds points in time rather than days."""
    return isinstance(df.schema[column].dataType, (T.TimestampType, T.TimestampNTZType))


def within_days(df: DataFrame, day_col: str, first: _dt.date, last: _dt.date) -> Column:
    """Whether ``day_col``, a date or a timestamp, falls on a day of [first, last].

    The last day of a timestamp column counts up to midnight. The column is
    compared bare, so the test is pushed down for either type.
    """
    if not is_timestamp(df, day_col):
        return F.col(day_col).between(F.lit(first), F.lit(last))
    kind = df.schema[day_col].dataType
    return (F.col(day_col) >= F.lit(first).cast(kind)) & (F.col(day_col) < F.lit(last + _dt.timedelta(days=1)).cast(kind))


def in_window(df: DataFrame, start: str | _dt.date, end: str | _dt.date, day_col: str = "dt") -> DataFrame:
    """Rows whose day lies in the closed window [start, end]."""
    return df.where(within_days(df, day_col, *check_window(start, end)))


def on_day(df: DataFrame, day: str | _dt.date, day_col: str = "dt") -> DataFrame:
    """Rows of one day."""
    day = as_day(day)
    return df.where(within_days(df, day_col, day, day) if is_timestamp(df, day_col) else F.col(day_col) == F.lit(day))


def from_source(df: DataFrame, source: str, source_col: str = "src") -> DataFrame:
    """Rows of one source, matched exactly (case and spaces matter)."""
    return df.where(F.col(source_col) == F.lit(source))


def scoped(
    df: DataFrame,
    start: str | _dt.date,
    end: str | _dt.date,
    source: str | None = None,
    day_col: str = "dt",
    source_col: str = "src",
) -> DataFrame:
    """Rows in a window, of one source or (``source=None``) of all."""
    rows = in_window(df, start, end, day_col)
    return rows if source is None else from_source(rows, source, source_col)


def normalize_day_column(df: DataFrame, day_col: str = "dt") -> DataFrame:
    """Give ``day_col`` the date type, whatever type the input stores it as.

    A timestamp is cut to its date, so a closed window keeps the whole last
    day (comparing a timestamp with a day stops at its midnight). A string
    must read ``yyyy-MM-dd``; anything else fails the query rather than
    silently leaving rows out of every window.
    """
    dtype = df.schema[day_col].dataType
    if isinstance(dtype, T.DateType):
        return df
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        day = F.to_date(F.col(day_col))
    elif isinstance(dtype, T.StringType):
        day = F.to_date(F.col(day_col), "yyyy-MM-dd")
    else:
        raise TypeError(f"cannot read {day_col!r} of type {dtype.simpleString()} as a day")
    return df.withColumn(day_col, day)
