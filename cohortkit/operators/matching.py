"""Matching devices and records: places in a hash order, control devices, and the last event before a record."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.functions.hashing import draw_hex
from cohortkit.operators.filters import scoped

BIN_DIGITS = 3


def hash_places(
    rows: DataFrame, by: Sequence[str], key: str, seed: int, salt: str | None = None
) -> DataFrame:
    """``rows`` with ``place``, from 1, in the order of the draw within each group of ``by``; ties go by ``key``.

    The first hash digits deal each group into 4096 bins of about equal size.
    Rows are put in order within a bin only, and the bins' sizes say where each
    one starts, so a group that holds most rows is still spread over many
    tasks. ``rows`` is read twice. Nulls in ``by`` form groups of their own.
    """
    points = rows.withColumn("__point", draw_hex(key, seed, salt))
    points = points.withColumn("__bin", F.substring("__point", 1, BIN_DIGITS))
    group = [*by, "__bin"]
    sizes = points.groupBy(*group).agg(F.count(F.lit(1)).alias("__n"))
    before = F.sum("__n").over(Window.partitionBy(*by).orderBy("__bin")) - F.col("__n")
    starts = sizes.select(*[F.col(c).alias(f"{c}__of") for c in group], before.alias("__before"))
    same = [F.col(c).eqNullSafe(F.col(f"{c}__of")) for c in group]
    within = F.row_number().over(Window.partitionBy(*group).orderBy("__point", key))
    placed = points.withColumn("__within", within).join(starts, same)
    return placed.select(*rows.columns, (F.col("__before") + F.col("__within")).alias("place"))


def device_profiles(rows: DataFrame, key: str = "did") -> DataFrame:
    """Per device its most frequent ``os`` and ``country``, and ``band``, the whole part of log2 of its rows.

    Labels are trimmed, ``os`` lower-cased and ``country`` upper-cased; null is
    a value too. Ties go to the first label in binary order, null last.
    """
    labels = {"os": F.lower(F.trim("os")), "country": F.upper(F.trim("country"))}
    each = F.explode(F.array(*[F.struct(F.lit(name).alias("name"), label.alias("label")) for name, label in labels.items()]))
    counts = rows.select(key, each.alias("is")).groupBy(key, "is").agg(F.count(F.lit(1)).alias("n"))
    label = F.col("is.label")
    rank = F.struct((-F.col("n")).alias("n"), label.isNull().alias("missing"), label.alias("label"))
    top = [F.min(F.when(F.col("is.name") == name, rank))["label"].alias(name) for name in labels]
    total = F.sum(F.when(F.col("is.name") == "os", F.col("n")))
    return counts.groupBy(key).agg(*top, (F.length(F.bin(total)) - 1).alias("band"))


def matched_controls(
    events: DataFrame,
    seen: tuple[str | _dt.date, str | _dt.date],
    reached: tuple[str | _dt.date, str | _dt.date],
    *,
    source: str,
    reached_source: str,
    seed: int = 42,
    key: str = "did",
) -> DataFrame:
    """A control for each device of ``source`` that ``reached_source`` reached later.

    Candidates are the devices that ``source`` saw in the window ``seen``; those
    with a row of ``reached_source`` in the window ``reached`` are reached.
    Within each (``os``, ``country``, ``band``), see :func:`device_profiles`,
    reached and other devices are put in the order of the draw and paired
    place by place. One row per reached device; ``control_<key>`` is null where
    the others ran out. Null keys don't count.
    """
    profiles = device_profiles(scoped(events, *seen, source=source).where(F.col(key).isNotNull()), key)
    hit = scoped(events, *reached, source=reached_source).where(F.col(key).isNotNull()).select(key).distinct()
    sides = profiles.join(hit.withColumn("reached", F.lit(True)), key, "left").withColumn("reached", F.col("reached").isNotNull())
    cell = ["os", "country", "band"]
    placed = hash_places(sides.checkpoint(eager=True), [*cell, "reached"], key, seed)
    match = [*cell, "place"]
    others = placed.where(~F.col("reached")).select(F.col(key).alias(f"control_{key}"), *[F.col(c).alias(f"{c}__of") for c in match])
    same = [F.col(c).eqNullSafe(F.col(f"{c}__of")) for c in match]
    return placed.where("reached").join(others, same, "left").select(key, f"control_{key}", *cell)


def minute_of(ts: Column) -> Column:
    """Whole minutes since 1970 of a timestamp without time zone."""
    return (F.unix_date(ts.cast("date")).cast("long") * 24 + F.hour(ts)) * 60 + F.minute(ts)


def last_before(
    records: DataFrame, earlier: DataFrame, fields: Sequence[str], within: _dt.timedelta, key: str = "did", ts: str = "ts"
) -> DataFrame:
    """``records`` with a struct ``last``: the latest row of ``earlier`` with the same key, at most ``within`` before.

    A row at the very time of the record counts. ``fields`` are the columns of
    ``earlier`` in ``last``, after ``ts``; ties in time go to the greatest of
    them in turn, null being least. ``last`` is null where there is none, or
    where the record has no key or time. Every record comes back once.

    Rows meet within one minute of one key. What earlier minutes offer is a
    single row each, so the busiest key brings no more rows to one task than
    there are minutes, and no pairs are formed.
    """
    found = F.struct(ts, *fields)
    usable = F.col(key).isNotNull() & F.col(ts).isNotNull()
    offers = earlier.where(usable).select(F.col(key).alias("k"), F.col(ts).alias("t"), F.lit(None).alias("record"), found.alias("offer"))
    asked = F.struct(*[F.col(f"`{c}`") for c in records.columns])
    asks = records.where(usable).select(F.col(key).alias("k"), F.col(ts).alias("t"), asked.alias("record"), F.lit(None).alias("offer"))
    both = asks.unionByName(offers).withColumn("minute", minute_of(F.col("t")))

    same_minute = Window.partitionBy("k", "minute").orderBy("t", F.col("record").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    met = both.withColumn("now", F.max("offer").over(same_minute)).where(F.col("record").isNotNull())
    minutes = both.groupBy("k", "minute").agg(F.max("offer").alias("offer"))
    past = Window.partitionBy("k").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    minutes = minutes.select("k", "minute", F.max("offer").over(past).alias("past"))
    last = F.coalesce("now", "past")
    matched = met.join(minutes, ["k", "minute"]).withColumn("last", F.when(last[ts] >= F.col("t") - F.lit(within), last))
    rest = records.where(~usable).withColumn("last", F.lit(None).cast(matched.schema["last"].dataType))
    return matched.select("record.*", "last").unionByName(rest)
