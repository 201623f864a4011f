"""Streaming jobs: stopped and restarted on their checkpoint, they neither repeat nor drop rows."""

import datetime as dt
import hashlib
import random

import pytest
from pyspark.sql import functions as F

from cohortkit.functions import is_drawn
from cohortkit.schema import FEED_COLUMNS, FEED_SCHEMA
from cohortkit.session import fresh_path
from cohortkit.sources import FeedTables, read_events, read_snapshot
from cohortkit.streaming import (
    feed_stream,
    first_seen,
    first_seen_stream,
    follow_cohort_stream,
    panel_counts,
    panel_counts_stream,
    two_step_records,
    two_step_stream,
)
from cohortkit.streaming.batch_table import BatchTable


@pytest.fixture
def arrivals(spark, sf001):
    """A folder the feed arrives in, one file per delivery week, and the deliveries in order."""
    events = FeedTables(spark, sf001).feed_events()
    folder = fresh_path(spark, "arrivals")
    weeks = []
    start = dt.date(2022, 12, 4)
    while start <= dt.date(2023, 1, 15):
        end = start + dt.timedelta(days=6)
        weeks.append(lambda a=start, b=end: events.where(F.col("dt").between(a, b))
                     .coalesce(1).write.mode("append").parquet(folder))
        start = end + dt.timedelta(days=1)
    return events, folder, weeks


def run_with_restart(start_query, weeks):
    for deliver in weeks[:3]:
        deliver()
    start_query().awaitTermination()
    start_query().awaitTermination()  # a restart with nothing new adds nothing
    for deliver in weeks[3:]:
        deliver()
    start_query().awaitTermination()


def bag(df):
    return sorted(tuple(r) for r in df.collect())


def test_follow_cohort_stream(spark, sf001, arrivals):
    events, folder, weeks = arrivals
    cohort = read_snapshot(spark, FeedTables(spark, sf001).path("cohort_snapshots"), "bidgrid", "2022-12-17")
    sink, checkpoint = fresh_path(spark, "sink"), fresh_path(spark, "checkpoint")
    run_with_restart(lambda: follow_cohort_stream(
        feed_stream(spark, folder, max_files_per_trigger=1), cohort, sink, checkpoint,
        source="bidgrid", start="2022-12-18", end="2022-12-24"), weeks)
    expected = events.where((F.col("src") == "bidgrid") & F.col("dt").between("2022-12-18", "2022-12-24")).join(
        cohort.distinct(), "did", "left_semi").select(*FEED_COLUMNS)
    got = read_events(spark, sink).select(*FEED_COLUMNS)
    assert got.count() == expected.count() > 0
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_panel_counts_stream(spark, arrivals):
    events, folder, weeks = arrivals
    sink, checkpoint = fresh_path(spark, "sink"), fresh_path(spark, "checkpoint")
    run_with_restart(lambda: panel_counts_stream(
        feed_stream(spark, folder, max_files_per_trigger=1), sink, checkpoint, 0.05), weeks)
    panel = events.where(is_drawn(F.col("did"), 0.05, 42))
    expected = panel.groupBy("src", "dt").agg(F.count(F.lit(1)).alias("records"),
                                               F.countDistinct("did").alias("devices"))
    assert bag(panel_counts(spark, sink)) == bag(expected)


@pytest.mark.parametrize("order", [1, -1], ids=["in order", "latest first"])
def test_first_seen_stream(spark, arrivals, order):
    events, folder, weeks = arrivals
    sink, checkpoint = fresh_path(spark, "sink"), fresh_path(spark, "checkpoint")
    run_with_restart(lambda: first_seen_stream(
        feed_stream(spark, folder, max_files_per_trigger=1), sink, checkpoint, 0.05), weeks[::order])
    panel = events.where(is_drawn(F.col("did"), 0.05, 42))
    expected = panel.groupBy("did", "src").agg(F.min("received_at").alias("first_seen"),
                                                F.min("dt").alias("first_dt"))
    assert bag(first_seen(spark, sink)) == bag(expected)


def test_follow_cohort_stream_with_the_draw_as_prefilter(spark, arrivals):
    from cohortkit.operators import sample_ids

    events, folder, weeks = arrivals
    for deliver in weeks:
        deliver()
    cohort = sample_ids(events, "2022-12-11", "2022-12-17", 0.2, source="bidgrid").select("did")
    outputs = []
    for draw in (None, is_drawn(F.col("did"), 0.2, 42)):
        sink, checkpoint = fresh_path(spark, "sink"), fresh_path(spark, "checkpoint")
        follow_cohort_stream(feed_stream(spark, folder), cohort, sink, checkpoint, source="bidgrid",
                             start="2022-12-18", end="2022-12-24", draw=draw).awaitTermination()
        outputs.append(bag(read_events(spark, sink).select(*FEED_COLUMNS)))
    assert outputs[0] == outputs[1] and outputs[0]


WEEKS = [dt.date(2023, 1, 7) + dt.timedelta(days=7 * w) for w in range(3)]


def two_step_rows(spark):
    """Made-up rows: IDs seen in some of three weeks, repeats, other sources and missing IDs."""
    full = []
    for i in range(60):
        for w, day in enumerate(WEEKS):
            if (i >> w) & 1 or i % 7 == 0:
                full += [(i * 10 + w, f"d{i}", "a" if i % 5 else "b", day)] * (1 + (i % 11 == 0))
    full.append((999, None, "a", WEEKS[1]))
    return [(e, d, s, day, None, dt.datetime.combine(day, dt.time(1)), None, None, None, None, None, None, None) for e, d, s, day in full]


@pytest.mark.parametrize("lots, epoch", [(1, 500), (5, 2), (7, 1)])
def test_two_step_stream_ignores_order_and_division(spark, lots, epoch):
    rows = two_step_rows(spark)
    random.Random(lots).shuffle(rows)
    folder, root, checkpoint = (fresh_path(spark, name) for name in ("arrivals", "two-step", "checkpoint"))
    for lot in range(lots):
        spark.createDataFrame(rows[lot::lots], FEED_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
        two_step_stream(feed_stream(spark, folder), root, checkpoint, 0.5, source="a", epoch=epoch).awaitTermination()
    drawn = lambda did, day: int(hashlib.md5(f"42:a:{day}:{did}".encode()).hexdigest()[:8], 16) < 1 << 31
    cohort = {(r[1], r[3]) for r in rows if r[2] == "a" and r[1] and drawn(r[1], r[3])}
    week = dt.timedelta(days=7)
    wanted = sorted((r[0], r[3] - week) for r in rows if r[2] == "a" and (r[1], r[3] - week) in cohort)
    got = two_step_records(spark, root, epoch=epoch).select("event_id", "snapshot_dt").collect()
    assert sorted(map(tuple, got)) == wanted and wanted


def test_a_batch_stopped_midway_is_replayed_without_repeats(spark, monkeypatch):
    rows = two_step_rows(spark)
    folder, root, checkpoint = (fresh_path(spark, name) for name in ("arrivals", "two-step", "checkpoint"))
    start = lambda: two_step_stream(feed_stream(spark, folder), root, checkpoint, 1.0, source="a")
    spark.createDataFrame(rows[::2], FEED_SCHEMA).write.mode("append").parquet(folder)
    start().awaitTermination()
    spark.createDataFrame(rows[1::2], FEED_SCHEMA).write.mode("append").parquet(folder)
    add = BatchTable.add

    def stop_after_records(table, batch, batch_id):
        stored = add(table, batch, batch_id)
        if table.root.endswith("records"):
            raise RuntimeError("stopped")
        return stored

    with monkeypatch.context() as patch:
        patch.setattr(BatchTable, "add", stop_after_records)
        with pytest.raises(Exception, match="stopped"):
            start().awaitTermination()
    start().awaitTermination()
    seen = {(r[1], r[3]) for r in rows if r[2] == "a" and r[1]}
    wanted = sorted(r[0] for r in rows if r[2] == "a" and (r[1], r[3] - dt.timedelta(days=7)) in seen)
    assert sorted(r.event_id for r in two_step_records(spark, root).collect()) == wanted
