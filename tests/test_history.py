"""Many feeds' cohorts at once: gaps filled, history rebuilt, devices purged. All rows are made up for the tests."""

import datetime as dt
from pathlib import Path

import pytest

from cohortkit.plans import purge
from cohortkit.plans.history import fill_snapshot_gaps, rebuild_history
from cohortkit.schema import FEED_SCHEMA, REGISTRY_SCHEMA, SNAPSHOT_SCHEMA
from cohortkit.sources import sinks
from cohortkit.sources.partitioned import read_events, read_manifest, read_snapshot_table

SATURDAY = dt.date(2023, 1, 7)
DAY = dt.timedelta(days=1)
ZEROED = "00000000-0000-0000-0000-000000000000"


def feed(spark, rows):
    """Feed rows from (did, src, dt, hour received, tags)."""
    full = [
        (i, did, src, day, None, dt.datetime.combine(day, dt.time(hour)), "app", "ios", "US", None, None, tags, None)
        for i, (did, src, day, hour, tags) in enumerate(rows)
    ]
    return spark.createDataFrame(full, FEED_SCHEMA)


def registry(spark, fractions):
    rows = [(src, "sdk", False, dt.date(2022, 1, 1), None, fraction, "team", None) for src, fraction in fractions.items()]
    return spark.createDataFrame(rows, REGISTRY_SCHEMA)


def files(root):
    return {p: p.stat().st_mtime_ns for p in Path(root).rglob("*.parquet") if "/_" not in str(p)}


@pytest.fixture
def events(spark):
    rows = [(f"d{i}", src, SATURDAY + DAY * w, 9, []) for src in ("a", "b") for w in (-7, 0, 3, 8) for i in range(20)]
    return feed(spark, rows + [(None, "a", SATURDAY, 9, []), ("d1", "a", SATURDAY + DAY * 3, 10, [])])


def test_gaps_are_filled_once_and_stored_cohorts_stay(spark, events, scratch):
    stored = [("old", "a", SATURDAY), ("old", "a", SATURDAY), (None, "a", SATURDAY)]
    spark.createDataFrame(stored, SNAPSHOT_SCHEMA).write.partitionBy("src", "dt").parquet(scratch)
    before = files(scratch)
    feeds = registry(spark, {"a": 1.0, "b": 1.0, "silent": 0.5, "none": 0.0})
    report = fill_snapshot_gaps(events, feeds, scratch, SATURDAY - 7 * DAY, SATURDAY)
    got = {(r.src, r.dt): r.ids for r in report.collect()}
    assert got == {
        ("a", SATURDAY - 7 * DAY): 20, ("b", SATURDAY - 7 * DAY): 20, ("b", SATURDAY): 20,
        **{(src, SATURDAY - week * DAY): 0 for src in ("silent", "none") for week in (0, 7)},
    }
    after = files(scratch)
    assert before.items() <= after.items()
    assert fill_snapshot_gaps(events, feeds, scratch, SATURDAY - 7 * DAY, SATURDAY).count() == 0
    assert files(scratch) == after


def test_a_bad_fraction_stops_before_any_write(spark, events, scratch):
    feeds = registry(spark, {"a": 0.5, "broken": 1.5, "unset": None})
    with pytest.raises(ValueError, match="broken, unset"):
        fill_snapshot_gaps(events, feeds, scratch, SATURDAY, SATURDAY)
    with pytest.raises(ValueError, match="broken, unset"):
        rebuild_history(events, feeds, f"{scratch}/ids", f"{scratch}/records", SATURDAY, SATURDAY)
    assert not Path(scratch.removeprefix("file:")).exists()


@pytest.mark.parametrize("most", [1_000_000, 0])
def test_history_follows_each_cohort_for_a_week(spark, events, scratch, most):
    feeds = registry(spark, {"a": 1.0, "b": 0.0})
    for _ in range(2):
        report = rebuild_history(events, feeds, f"{scratch}/ids", f"{scratch}/records", SATURDAY - 7 * DAY, SATURDAY,
                                 broadcast_max_ids=most)
        rows = read_events(spark, f"{scratch}/records").groupBy("src", "dt").count().collect()
        assert {tuple(r) for r in rows} == {("a", SATURDAY, 20), ("a", SATURDAY + 3 * DAY, 21)}
        assert report.rows == 41
    sizes = {(r.src, r.dt): r.ids for r in read_manifest(spark, f"{scratch}/ids").collect()}
    assert sizes == {("a", SATURDAY - 7 * DAY): 20, ("a", SATURDAY): 20, ("b", SATURDAY - 7 * DAY): 0, ("b", SATURDAY): 0}


@pytest.fixture
def consents(spark):
    return feed(spark, [
        ("no", "a", SATURDAY, 9, ["consent"]), (" NO", "b", SATURDAY, 10, [None, "no_consent"]),
        ("back", "a", SATURDAY, 9, ["no_consent"]), ("back", "a", SATURDAY, 10, ["consent"]),
        ("tied", "a", SATURDAY, 9, ["no_consent"]), ("tied", "a", SATURDAY, 9, ["consent"]),
        ("silent", "a", SATURDAY, 9, ["other"]), (None, "a", SATURDAY, 9, ["no_consent"]),
    ])


@pytest.fixture
def stored_records(spark, scratch):
    ids = ["no", "No ", "back", "tied", "silent", None, "new", "new", ZEROED]
    rows = [(did, "a", SATURDAY, 9, []) for did in ids] + [("new", "b", SATURDAY, 9, []), ("no", "c", SATURDAY, 9, [])]
    feed(spark, rows).write.partitionBy("src", "dt").parquet(scratch)
    return scratch


def remaining(spark, root):
    return sorted((r.src, r.did or "-") for r in read_events(spark, root).collect())


KEPT = [("a", "-"), ("a", "back"), ("a", "new"), ("a", "new"), ("a", "silent"), ("b", "new")]


@pytest.mark.parametrize("most", [1_000_000, 0])
def test_purge_removes_withdrawn_devices_only(spark, consents, stored_records, most):
    untouched = {p: t for p, t in files(stored_records).items() if "src=b" in str(p)}
    tables = {"records": (stored_records, FEED_SCHEMA)}
    report = purge.purge_withdrawn(consents, tables, broadcast_max_ids=most).collect()
    assert {tuple(r) for r in report} == {("records", "a", SATURDAY, 4), ("records", "c", SATURDAY, 1)}
    assert remaining(spark, stored_records) == KEPT
    assert untouched.items() <= files(stored_records).items()
    assert purge.purge_withdrawn(consents, tables).count() == 0


def test_purge_stopped_while_replacing_loses_no_row(spark, consents, stored_records, monkeypatch):
    def stop_half_way(df, root, scope, **options):
        df.limit(0).write.mode("overwrite").parquet(sinks.partition_dir(root, {"src": "a", "dt": SATURDAY}))
        raise RuntimeError("stopped")

    tables = {"records": (stored_records, FEED_SCHEMA)}
    with monkeypatch.context() as patch:
        patch.setattr(sinks, "replace_partitions", stop_half_way)
        with pytest.raises(RuntimeError, match="stopped"):
            purge.purge_withdrawn(consents, tables)
    assert remaining(spark, stored_records) != KEPT
    purge.purge_withdrawn(consents, tables)
    assert remaining(spark, stored_records) == KEPT
    assert sinks.finish_rewrites(spark, stored_records) == 0
    assert read_snapshot_table(spark, stored_records).count() == len(KEPT)
