"""Panels of constant size, control devices and the last event before a record, against plain Python."""

import datetime as dt
import hashlib
import random

import pytest
from oracle import duck_connection
from pyspark.sql import functions as F

from cohortkit.operators.matching import hash_places, last_before
from cohortkit.plans import job_runs
from cohortkit.plans.panels import panel_schema, replenish_panel, start_panel

WEEK = dt.timedelta(days=7)


def point(text: str) -> str:
    return hashlib.md5(text.encode()).hexdigest()[:8]


def expected_panel(seen: dict, source: str, saturdays: list, fraction: float) -> set:
    first = saturdays[0]
    members = {d: first for d in seen.get(first, ()) if int(point(f"42:{source}:{first}:{d}"), 16) < int(fraction * 2**32)}
    size, rows = len(members), {(d, first, first) for d in members}
    for end in saturdays[1:]:
        now, before = seen.get(end, set()), seen.get(end - WEEK, set())
        members = {d: joined for d, joined in members.items() if d in now or d in before}
        waiting = sorted(now - set(members), key=lambda d: (point(f"42:{source}:{end}:{d}"), d.encode()))
        members |= {d: end for d in waiting[: size - len(members)]}
        rows |= {(d, end, joined) for d, joined in members.items()}
    return rows


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_panel_keeps_its_size(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    seen = {}
    for did, day in duck_connection(data_dir).sql("SELECT DISTINCT did, dt FROM feed_events WHERE src = 'panelkit' AND did IS NOT NULL").fetchall():
        seen.setdefault(day + dt.timedelta(days=(5 - day.weekday()) % 7), set()).add(did)
    saturdays = [dt.date(2022, 12, 10) + i * WEEK for i in range(6)]
    rows = job_runs.replenished_panel(spark, data_dir).collect()
    assert {row.src for row in rows} == {"panelkit"}
    got = {(row.did, row.dt, row.joined) for row in rows}
    assert len(got) == len(rows) and got == expected_panel(seen, "panelkit", saturdays, 0.2)


def test_rerun_of_a_week_stores_the_same_panel(spark, scratch):
    rows = [(f"d{i}", "a'b", dt.date(2023, 1, 1) + dt.timedelta(days=7 * w + i % 7)) for i in range(300) for w in range(3) if (i + w) % 3]
    events = spark.createDataFrame([*rows, (None, "a'b", dt.date(2023, 1, 9))], "did string, src string, dt date")
    size = start_panel(events, scratch, "a'b", "2023-01-07", 0.3)
    stored = lambda: sorted(spark.read.schema(panel_schema(events)).parquet(scratch).collect())
    assert replenish_panel(events, scratch, "a'b", "2023-01-14", size) == size > 0
    once = stored()
    replenish_panel(events, scratch, "a'b", "2023-01-14", size)
    assert stored() == once


def test_places_are_the_hash_order_of_each_group(spark):
    rows = [(f"k{i}", None if i % 5 == 0 else "big") for i in range(3000)]
    placed = hash_places(spark.createDataFrame(rows, "k string, g string"), ["g"], "k", 42).collect()
    for group in (None, "big"):
        want = sorted((k for k, g in rows if g == group), key=lambda k: (point(f"42:{k}"), k))
        assert [r.k for r in sorted((r for r in placed if r.g == group), key=lambda r: r.place)] == want
    assert all(r.place >= 1 for r in placed)


def test_last_before_equals_a_search_by_hand(spark):
    draw, start = random.Random(5), dt.datetime(2022, 12, 31, 20)
    moment = lambda: None if draw.random() < 0.05 else start + dt.timedelta(seconds=30 * draw.randrange(12000))
    device = lambda: draw.choice(["hot"] * 6 + ["a", "b", None])
    records = [(i % 150, device(), moment()) for i in range(200)]
    records += records[:3]
    offers = [(device(), moment(), draw.randrange(3), draw.choice([None, 1, 2])) for _ in range(150)]
    found = last_before(
        spark.createDataFrame(records, "n int, did string, ts timestamp_ntz"),
        spark.createDataFrame(offers, "did string, ts timestamp_ntz, id int, price int"), ["id", "price"], dt.timedelta(hours=3),
    )

    def best(did, ts):
        if did is None or ts is None:
            return None
        fits = [o[1:] for o in offers if o[0] == did and o[1] and dt.timedelta(0) <= ts - o[1] <= dt.timedelta(hours=3)]
        return max(fits, key=lambda o: (o[0], o[1], o[2] or 0), default=None)

    got = [(r.n, r.did, r.ts, r.last and tuple(r.last)) for r in found.collect()]
    assert sorted(map(repr, got)) == sorted(repr((*r, best(*r[1:]))) for r in records)


def test_controls_are_similar_devices_that_were_not_reached(spark, sf001):
    pairs = job_runs.matched_control_cohort(spark, sf001)
    assert pairs.count() == pairs.select("did").distinct().count() == pairs.select("control_did").distinct().count() > 0
    assert pairs.where(F.col("did") == F.col("control_did")).isEmpty()
