"""Feed-quality operators on small made-up rows with ties, copies and NULLs."""

import datetime as dt

from cohortkit.operators import dedup_redeliveries, duplicate_event_report, id_variant_report, late_arrival_report

T = dt.datetime
D = dt.date
SCHEMA = "event_id bigint, did string, src string, dt date, ts timestamp_ntz, received_at timestamp_ntz"


def test_first_delivery_breaks_ties_by_day_then_source(spark):
    # Made-up deliveries of three events.
    rows = [
        (1, "a", "s2", D(2022, 12, 2), None, T(2022, 12, 2, 9)),
        (1, "a", "s1", D(2022, 12, 1), None, T(2022, 12, 1, 9)),   # earliest arrival wins
        (2, "b", "s2", D(2022, 12, 1), None, T(2022, 12, 1, 8)),
        (2, "b", "s1", D(2022, 12, 1), None, T(2022, 12, 1, 8)),   # same arrival and day: smaller source
        (3, None, "s1", D(2022, 12, 3), None, T(2022, 12, 3, 8)),
        (3, None, "s1", D(2022, 12, 3), None, T(2022, 12, 3, 8)),  # exact copy
    ]
    out = {r.event_id: (r.src, r.dt) for r in dedup_redeliveries(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert out == {1: ("s1", D(2022, 12, 1)), 2: ("s1", D(2022, 12, 1)), 3: ("s1", D(2022, 12, 3))}


def test_copies_late_rows_and_variants(spark):
    # Made-up rows: one exact copy, a late row, a row without event time, a clock ahead.
    rows = [
        (1, "Ab ", "s", D(2022, 12, 5), T(2022, 12, 5, 1), T(2022, 12, 5, 2)),
        (1, "Ab ", "s", D(2022, 12, 5), T(2022, 12, 5, 1), T(2022, 12, 5, 2)),
        (2, "ab", "s", D(2022, 12, 5), T(2022, 12, 2, 1), T(2022, 12, 5, 3)),
        (3, None, "s", D(2022, 12, 5), None, T(2022, 12, 5, 4)),
        (4, "x", "s", D(2022, 12, 5), T(2022, 12, 5, 9), T(2022, 12, 5, 5)),
    ]
    frame = spark.createDataFrame(rows, SCHEMA)
    dup = duplicate_event_report(frame).first()
    assert (dup.rows, dup.distinct_rows, dup.extra_copies, dup.event_ids) == (5, 4, 1, 4)
    late = late_arrival_report(frame).first()
    assert (late.rows, late.late, late.null_ts, late.ahead, late.max_lag_days) == (5, 1, 1, 1, 3)
    variants = id_variant_report(frame).collect()
    assert [(r.canonical, r.variants, r.rows) for r in variants] == [("ab", 2, 3)]
