"""Window bounds, NULL IDs, source scope and repeats on a sixteen-row table, with no randomness."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cohortkit.operators import cohort_records, records_for_ids, sample_ids

D = dt.date
# Made-up rows: rid, did, src, dt. ID window 2018-09-09..15, extraction day 2018-09-18.
ROWS = [
    (1, "a", "s1", D(2018, 9, 9)),    # first day of the window
    (2, "a", "s1", D(2018, 9, 12)),   # repeated ID
    (3, "b", "s1", D(2018, 9, 15)),   # last day of the window
    (4, "c", "s1", D(2018, 9, 8)),    # day before the window
    (5, "d", "s1", D(2018, 9, 16)),   # day after the window
    (6, "e", "s2", D(2018, 9, 10)),   # in the window, other source
    (7, None, "s1", D(2018, 9, 11)),  # NULL ID in the window
    (8, "f", "s1", D(2018, 9, 13)),   # cohort member with no later record
    (9, "a", "s1", D(2018, 9, 18)),   # match
    (10, "a", "s1", D(2018, 9, 18)),  # second record of the same ID
    (11, "b", "s1", D(2018, 9, 18)),  # match
    (12, "a", "s2", D(2018, 9, 18)),  # cohort member in another source
    (13, "c", "s1", D(2018, 9, 18)),  # not in the cohort
    (14, None, "s1", D(2018, 9, 18)), # NULL never joins
    (15, "b", "s1", D(2018, 9, 17)),  # cohort member, other day
    (16, "e", "s1", D(2018, 9, 18)),  # seen in the window only under s2
]


@pytest.fixture(scope="module")
def events(spark):
    return spark.createDataFrame(ROWS, "rid int, did string, src string, dt date")


def rids(df):
    return sorted(r.rid for r in df.select("rid").collect())


def test_cohort_at_fraction_one(events):
    cohort = sample_ids(events, "2018-09-09", "2018-09-15", 1.0, source="s1").collect()
    assert sorted(r.did for r in cohort) == ["a", "b", "f"]
    assert {(r.src, r.dt) for r in cohort} == {("s1", D(2018, 9, 15))}


def test_hash_draw_at_fraction_0_6(events):
    cohort = sample_ids(events, "2018-09-09", "2018-09-15", 0.6, source="s1", seed=42)
    assert sorted(r.did for r in cohort.collect()) == ["b", "f"]


def test_records_for_stored_ids(spark, events):
    ids = spark.createDataFrame([("a",), ("b",), ("f",)], "did string")
    assert rids(records_for_ids(events, ids, "2018-09-18", source="s1")) == [9, 10, 11]


def test_snapshot_stored_twice(spark, events):
    ids = spark.createDataFrame([("a",), ("b",), ("f",)] * 2, "did string")
    assert rids(records_for_ids(events, ids, "2018-09-18", source="s1")) == [9, 10, 11]
    assert rids(records_for_ids(events, ids, "2018-09-18", source="s1", keep_duplicates=True)) == [
        9, 9, 10, 10, 11, 11
    ]


def test_records_for_ids_all_sources(spark, events):
    ids = spark.createDataFrame([("a",), ("b",), ("f",), (None,)], "did string")
    assert rids(records_for_ids(events, ids, "2018-09-18")) == [9, 10, 11, 12]


def test_two_window_sample(events):
    kept = cohort_records(events, ("2018-09-09", "2018-09-15"), ("2018-09-16", "2018-09-22"), 1.0, source="s1")
    assert rids(kept) == [9, 10, 11, 15]
    everywhere = cohort_records(events, ("2018-09-09", "2018-09-15"), ("2018-09-16", "2018-09-22"), 1.0)
    assert rids(everywhere) == [9, 10, 11, 12, 15, 16]


def test_windows_in_either_order(events):
    forward = cohort_records(events, ("2018-09-16", "2018-09-22"), ("2018-09-09", "2018-09-15"), 1.0, source="s1")
    # IDs seen in the later window: a, b, c, d; their records of the earlier one (c's is a day before it).
    assert rids(forward) == [1, 2, 3]


def test_reversed_window_is_refused(events):
    with pytest.raises(ValueError):
        sample_ids(events, "2018-09-15", "2018-09-09", 0.5, source="s1")


def test_payload_passes_through(spark):
    rows = [
        (1, "a", "o'x", D(2018, 9, 18), Decimal("12.50"), ["t1"], {"k": "v"}, (1.0, 2.0)),
        (2, "a", "007", D(2018, 9, 18), None, [], None, None),
    ]
    schema = (
        "rid int, did string, src string, dt date, amount decimal(12,2), tags array<string>, "
        "attrs map<string,string>, geo struct<lat: double, lon: double>"
    )
    events = spark.createDataFrame(rows, schema)
    ids = spark.createDataFrame([("a",)], "did string")
    out = records_for_ids(events, ids, "2018-09-18", source="o'x").collect()
    assert len(out) == 1 and out[0].attrs == {"k": "v"} and out[0].geo.lon == 2.0
    assert out[0].tags == ["t1"] and float(out[0].amount) == 12.5
    assert records_for_ids(events, ids, "2018-09-18", source="o").count() == 0
    assert records_for_ids(events.where(F.col("src") == "007"), ids, "2018-09-18").count() == 1


def test_day_column_of_other_types(spark):
    import datetime as _dt

    from cohortkit.operators import normalize_day_column

    # Made-up rows whose day is stored as a timestamp late in the window's last day, and as text.
    stamped = spark.createDataFrame([("a", "s1", _dt.datetime(2018, 9, 15, 23, 30))], "did string, src string, dt timestamp")
    texts = spark.createDataFrame([("a", "s1", "2018-09-15")], "did string, src string, dt string")
    for frame in (stamped, texts):
        cohort = sample_ids(normalize_day_column(frame), "2018-09-09", "2018-09-15", 1.0, source="s1")
        assert [r.did for r in cohort.collect()] == ["a"]
    bad = spark.createDataFrame([("a", "s1", "15/09/2018")], "did string, src string, dt string")
    with pytest.raises(Exception):
        normalize_day_column(bad).collect()
