"""Extracting the records of a cohort: a day, a window, or an as-of backfill."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.functions.dates import check_window
from cohortkit.functions.hashing import check_fraction, is_drawn
from cohortkit.functions.ids import canonical_id
from cohortkit.operators.filters import scoped
from cohortkit.operators.joins import BROADCAST_MAX_IDS, follow_ids
from cohortkit.operators.sampling import sample_ids


def records_for_ids(
    events: DataFrame,
    ids: DataFrame,
    start: str | _dt.date,
    end: str | _dt.date | None = None,
    *,
    source: str | None = None,
    keep_duplicates: bool = False,
    key: str = "did",
    draw: Column | None = None,
    broadcast_max_ids: int = BROADCAST_MAX_IDS,
    source_col: str = "src",
    day_col: str = "dt",
) -> DataFrame:
    """Records of one day (or window) whose key is in ``ids``.

    ``source`` limits the records to one source; ``None`` follows the IDs
    into every source. Each matching record appears once, whatever the
    repeats in ``ids``, unless ``keep_duplicates`` asks for plain join
    semantics (one copy per stored copy of the ID). ``draw``, when given, is
    a row predicate every ID in ``ids`` satisfies (the hash draw that made
    the cohort); it is applied right after the scan, so records that cannot
    match are dropped before any exchange.
    """
    rows = scoped(events, start, end if end is not None else start, source, day_col, source_col)
    if draw is not None:
        rows = rows.where(draw)
    return follow_ids(rows, ids, key, keep_duplicates=keep_duplicates, broadcast_max_ids=broadcast_max_ids)


def cohort_records(
    events: DataFrame,
    id_window: tuple,
    record_window: tuple,
    fraction: float,
    *,
    source: str | None = None,
    seed: int = 42,
    salt: str | None = None,
    method: str = "hash",
    key: str = "did",
    broadcast_max_ids: int = BROADCAST_MAX_IDS,
    source_col: str = "src",
    day_col: str = "dt",
) -> DataFrame:
    """Two-window sample: draw IDs seen in ``id_window``, return their records in ``record_window``.

    The windows may overlap or come in either order. With the hash method
    the draw is also applied to the record side before the join: a record
    whose key is not drawn can never match, so most rows are dropped right
    after the scan and never reach an exchange.
    """
    fraction = check_fraction(fraction)
    check_window(*record_window)
    cohort = sample_ids(
        events, *id_window, fraction, source=source, seed=seed, salt=salt, method=method,
        key=key, source_col=source_col, day_col=day_col,
    ).select(key)
    rows = scoped(events, *record_window, source, day_col, source_col)
    if method == "hash":
        rows = rows.where(is_drawn(F.col(key), fraction, seed, salt))
    return follow_ids(rows, cohort, key, materialize=True, broadcast_max_ids=broadcast_max_ids)


def snapshot_for_each_day(
    snapshot_days: DataFrame, start: str | _dt.date, end: str | _dt.date, day_col: str = "dt"
) -> DataFrame:
    """Map each day of [start, end] to the latest snapshot date strictly before it.

    One ordered pass over a calendar timeline (the days of the range plus
    the distinct snapshot dates); days with no earlier snapshot are left
    out. The result has one row per day, so its size is fixed by the range.
    """
    first, last = check_window(start, end)
    spark = snapshot_days.sparkSession
    n_days = (last - first).days + 1
    days = spark.range(n_days).select(
        F.date_add(F.lit(first), F.col("id").cast("int")).alias("t"),
        F.lit(None).cast("date").alias("snap"),
        F.lit(0).alias("order"),
    )
    snaps = snapshot_days.select(F.col(day_col).alias("t")).where(F.col("t") < F.lit(last)).distinct()
    # A snapshot dated D only applies from D + 1, so it sorts after day D.
    timeline = days.unionByName(snaps.select("t", F.col("t").alias("snap"), F.lit(1).alias("order")))
    ordered = Window.orderBy("t", "order").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    mapped = timeline.withColumn("snapshot_dt", F.last("snap", ignorenulls=True).over(ordered))
    return mapped.where((F.col("order") == 0) & F.col("snapshot_dt").isNotNull()).select(
        F.col("t").alias(day_col), "snapshot_dt"
    )


def backfill_records(
    events: DataFrame,
    snapshots: DataFrame,
    source: str,
    start: str | _dt.date,
    end: str | _dt.date,
    *,
    key: str = "did",
    broadcast_max_ids: int = BROADCAST_MAX_IDS,
    source_col: str = "src",
    day_col: str = "dt",
) -> DataFrame:
    """For each day of a range, a source's records for its latest earlier cohort.

    Returns the records plus ``snapshot_dt``, the snapshot used. A missing
    weekly snapshot means the one before it is used.
    """
    stored = snapshots.where(F.col(source_col) == F.lit(source))
    day_map = snapshot_for_each_day(stored.select(day_col), start, end, day_col)
    rows = scoped(events, start, end, source, day_col, source_col)
    # The day map has one row per day of the range: a broadcast of fixed size.
    rows = rows.join(F.broadcast(day_map), day_col, "inner")
    cohort = stored.select(key, F.col(day_col).alias("snapshot_dt"))
    matched = follow_ids(rows, cohort, [key, "snapshot_dt"], broadcast_max_ids=broadcast_max_ids)
    return matched.select(*events.columns, "snapshot_dt")


def event_day_records(
    events: DataFrame,
    ids: DataFrame,
    start: str | _dt.date,
    end: str | _dt.date,
    *,
    source: str,
    key: str = "did",
    broadcast_max_ids: int = BROADCAST_MAX_IDS,
) -> DataFrame:
    """A cohort's events of some days by their own time, each event once.

    IDs match in canonical form, however either side spells them. Late and
    re-sent deliveries count with the day of their event. Of an event's
    deliveries the first one is kept (least ``received_at``, ``dt``, ID and
    ``ts``), chosen among the cohort's records only. Returns the columns of
    ``events``, with ``key`` in canonical form, and ``event_day``.
    """
    canonical = canonical_id(F.col(key))
    rows = scoped(events, start, end, source, day_col="ts").withColumn(key, canonical)
    cohort = ids.select(canonical.alias(key))
    rows = follow_ids(rows, cohort, key, broadcast_max_ids=broadcast_max_ids)
    order = F.struct("received_at", "dt", key, "ts")
    first = rows.groupBy("event_id").agg(F.min_by(F.struct(*events.columns), order).alias("row"))
    return first.select("row.*").withColumn("event_day", F.to_date("ts"))
