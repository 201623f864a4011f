"""Reading a table whose files changed format over time in the one schema that it has today."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortkit.functions.dates import as_day
from cohortkit.schema import FEED_SCHEMA


@dataclass(frozen=True)
class FileFormat:
    """The columns and types of the files written from ``first`` to ``last``, both included; None leaves an end open."""

    schema: T.StructType
    first: str | _dt.date | None = None
    last: str | _dt.date | None = None

    def __post_init__(self):
        for day in (self.first, self.last):
            if day is not None:
                as_day(day)


def fitted(name: str, stored: T.DataType, wanted: T.DataType) -> Column:
    """Column ``name`` in its wanted type. A value that does not fit stops the query with the column's name.

    A fraction with more decimals than the type keeps does not fit either:
    nothing is rounded.
    """
    value = F.col(name)
    if stored == wanted:
        return value
    converted = value.try_cast(wanted)
    fits = converted.isNotNull()
    if isinstance(wanted, T.DecimalType):
        fits &= F.coalesce(value.try_cast(T.DecimalType(38, 18)) == converted, F.lit(False))
    message = F.concat(F.lit(f"column {name!r} holds a value that is no {wanted.simpleString()}: "), value.cast("string"))
    return F.when(value.isNull() | fits, converted).otherwise(F.raise_error(message).cast(wanted))


def read_formats(
    spark: SparkSession, root: str, formats: Sequence[FileFormat], schema: T.StructType = FEED_SCHEMA, day_col: str = "dt"
) -> DataFrame:
    """The table under ``root``, partitioned by ``day_col`` among others, in ``schema``.

    Each format reads the files of its own days only, so no file is opened
    with another one's types. Columns that a format lacks are null. Days that
    no format covers are left out; days covered by two would come twice, and
    are refused.
    """
    ends = sorted((as_day(f.first or _dt.date.min), as_day(f.last or _dt.date.max)) for f in formats)
    if not ends or any(last >= first for (_, last), (first, _) in zip(ends, ends[1:])):
        raise ValueError("formats must cover separate ranges of days")

    def part(form: FileFormat) -> DataFrame:
        rows = spark.read.schema(form.schema).parquet(root)
        if form.first is not None:
            rows = rows.where(F.col(day_col) >= F.lit(as_day(form.first)))
        if form.last is not None:
            rows = rows.where(F.col(day_col) <= F.lit(as_day(form.last)))
        held = {field.name: field.dataType for field in form.schema}
        columns = [
            (fitted(f.name, held[f.name], f.dataType) if f.name in held else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in schema
        ]
        return rows.select(*columns)

    return reduce(DataFrame.unionByName, map(part, formats))
